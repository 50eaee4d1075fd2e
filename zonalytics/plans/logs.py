"""Ready-made jobs over the request log, the experiment table and the eviction counter.

Each job takes a SparkSession and the folder holding ``request_log.parquet``,
``experiments.parquet`` and ``eviction_samples.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import from_micros, guarded_ratio, micros_between, nan_to_null, seconds_between, to_micros
from zonalytics.functions.dimension import broadcast_if_small
from zonalytics.functions.quantiles import approx_percentiles, exact_percentiles
from zonalytics.functions.requests import QUERY_TYPES
from zonalytics.operators import metrics as M
from zonalytics.plans.zonal import CATALOG_CTE
from zonalytics.session import work_path
from zonalytics.sources.logs import LOG_COLUMNS, read_log_csv, request_log, write_log_csv
from zonalytics.sources.tables import read_table
from zonalytics.sources.zones import zone_catalog

REPORT_COLUMNS = ["run_id", "total", "hits", "misses", "hit_rate", "throughput", "p50", "p95", "eviction_rate",
                  "t_cache", "t_db", "cache_efficiency"]

RUN_SETTINGS = ["cache_mb", "policy", "distribution", "ttl_s"]
# Size of the service's response to each query type.
RESPONSE_BYTES = {"Q1": 50_000, "Q2": 100_000, "Q3": 100_000, "Q4": 50_000, "Q5": 300_000}
KEY_THRESHOLD = r"\Aconf=([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\z"


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_log(read_table(spark, data_dir, "request_log"))


def evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.eviction_totals(read_table(spark, data_dir, "eviction_samples"))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_report(log_table(spark, data_dir), evictions(spark, data_dir)).select(*REPORT_COLUMNS)


def csv_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as the log writer does (padded header names, CRLF, whole seconds
    without a fraction), read it back by trimmed header name and report per run."""
    path = work_path(spark, "log_csv")
    write_log_csv(log_table(spark, data_dir), path, header_pad=" ", line_sep="\r\n", drop_zero_fraction=True)
    return M.log_report(read_log_csv(spark, path), evictions(spark, data_dir)).select(*REPORT_COLUMNS)


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one folder of CSV files per run in the wire names; report lines and files."""
    path = work_path(spark, "log_export")
    write_log_csv(log_table(spark, data_dir), path)
    back = read_log_csv(spark, path).withColumn("_file", F.input_file_name())
    return back.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files"))


def log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with exact repeated rows removed (NULLs and NaNs equal)."""
    out = work_path(spark, "log_dedup")
    log_table(spark, data_dir).dropDuplicates().write.parquet(out)
    return spark.read.parquet(out)


def _same_row(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in LOG_COLUMNS]


def merge_into(spark: SparkSession, target_path: str, batch: DataFrame) -> None:
    """Append to the log table at ``target_path`` the distinct batch rows it lacks.

    Only target rows inside the batch's time range can equal a batch row, so the anti
    join reads just that range (the ts filter reaches the Parquet row-group statistics).
    Re-running a merged batch appends nothing.
    """
    bounds = batch.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds["lo"] is None:
        return
    target = spark.read.parquet(target_path).where(F.col("ts").between(bounds["lo"], bounds["hi"]))
    new = batch.dropDuplicates()
    fresh = new.join(target, _same_row(new, target), "left_anti")
    fresh.write.mode("append").parquet(target_path)


def merge_log_batch(spark: SparkSession, data_dir: str, from_ts: str = "2026-03-07 00:00:00",
                    to_ts: str = "2026-03-10 00:00:00") -> DataFrame:
    """Build the de-duplicated log up to ``from_ts``, merge the rows of [from_ts, to_ts)
    into it, merge the same batch again (a redelivery), and return the target."""
    log = log_table(spark, data_dir)
    lo, hi = F.lit(from_ts).cast("timestamp_ntz"), F.lit(to_ts).cast("timestamp_ntz")
    target = work_path(spark, "log_target")
    log.where(F.col("ts") < lo).dropDuplicates().write.parquet(target)
    batch = log.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    merge_into(spark, target, batch)
    merge_into(spark, target, batch)
    return spark.read.parquet(target)


def latency_by_query_type(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_table(spark, data_dir).withColumn("query_type", F.split(F.col("key"), ":", 2)[0])
    o, lat = F.col("outcome"), nan_to_null("latency_ms")
    agg = log.groupBy("run_id", "query_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(o == M.HIT).alias("hits"), F.count_if(o == M.MISS).alias("misses"),
        F.avg(F.when(o == M.HIT, lat)).alias("_mh"), F.avg(F.when(o == M.MISS, lat)).alias("_mm"))
    pct = exact_percentiles(log, ["run_id", "query_type"], "latency_ms", [0.5, 0.95], ["p50", "p95"]).drop("m")
    return agg.join(pct, ["run_id", "query_type"], "left").select(
        "run_id", "query_type", "events", "hits", "misses",
        F.when(F.col("hits") > 0, F.col("_mh")).otherwise(0.0).alias("t_cache"),
        F.when(F.col("misses") > 0, F.col("_mm")).otherwise(0.0).alias("t_db"), "p50", "p95")


def miss_latency_by_query_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of misses per run and query type: which zonal query costs most to compute."""
    keys = ["run_id", "query_type"]
    log = log_table(spark, data_dir).withColumn("query_type", F.substring_index("key", ":", 1))
    misses = log.where((F.col("outcome") == M.MISS) & F.col("query_type").isin(*QUERY_TYPES))
    means = misses.groupBy(*keys).agg(F.count(F.lit(1)).alias("misses"), F.avg(nan_to_null("latency_ms")).alias("mean_ms"))
    pct = exact_percentiles(misses, keys, "latency_ms", [0.5, 0.95], ["p50", "p95"]).drop("m")
    return means.join(pct, keys, "left").select(*keys, "misses", "mean_ms", "p50", "p95")


def with_key_parts(keyed: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``query_type``, ``zone_id`` and ``confidence_min``, read from the text of ``key``.

    A part that is missing, malformed or not in the catalog is NULL; no row is dropped.
    """
    parts = F.split("key", ":")
    number = F.regexp_extract(F.get(parts, F.lit(2)), KEY_THRESHOLD, 1)
    known = broadcast_if_small(zones.select("zone_id"))
    read = keyed.select(
        "*", F.when(F.get(parts, F.lit(0)).isin(*QUERY_TYPES), F.get(parts, F.lit(0))).alias("query_type"),
        F.get(parts, F.lit(1)).alias("_zone"), number.try_cast("double").alias("confidence_min"))
    return read.join(known, F.col("_zone") == known["zone_id"], "left").drop("_zone")


def enrich_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's analysis table: each row with the parts of its key and its run's settings."""
    log = log_table(spark, data_dir).withColumn("latency_ms", nan_to_null("latency_ms"))
    runs = broadcast_if_small(read_table(spark, data_dir, "experiments").select("run_id", *RUN_SETTINGS).dropDuplicates(["run_id"]))
    out = work_path(spark, "enriched_log")
    with_key_parts(log, zone_catalog(read_table(spark, data_dir, "zones"))).join(runs, "run_id", "left").select(
        *LOG_COLUMNS, "query_type", "zone_id", "confidence_min", *RUN_SETTINGS).write.parquet(out)
    return spark.read.parquet(out)


def preload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results to store before a run starts: most events per byte first, up to its memory cap.

    The log is reduced to one row per run and key before anything is ranked. A run's
    candidates are at most the well-formed keys: query types x zones x thresholds.
    """
    counts = log_table(spark, data_dir).groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("events"))
    runs = read_table(spark, data_dir, "experiments").select("run_id", "cache_mb").dropDuplicates(["run_id"])
    totals = counts.groupBy("run_id").agg(F.sum("events").alias("_all")).join(runs, "run_id")
    keys = with_key_parts(counts, zone_catalog(read_table(spark, data_dir, "zones"))).dropna(
        subset=["query_type", "zone_id", "confidence_min"])
    size = F.create_map(*[F.lit(x) for pair in RESPONSE_BYTES.items() for x in pair])[F.col("query_type")].cast("long")
    best = Window.partitionBy("run_id").orderBy((F.col("events") / F.col("bytes")).desc(), "key")
    upto = best.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = keys.withColumn("bytes", size).select(
        "run_id", F.row_number().over(best).alias("rank"), "key", "events", "bytes",
        F.sum("bytes").over(upto).alias("_bytes"), F.sum("events").over(upto).alias("_events"))
    return ranked.join(totals, "run_id").where(F.col("_bytes") <= F.col("cache_mb").cast("long") * 1_048_576).select(
        "run_id", "rank", "key", "events", "bytes", (F.col("_events") / F.col("_all")).alias("coverage"))


def latency_percentiles_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_table(spark, data_dir).where(F.col("outcome").isin(M.HIT, M.MISS))
    keys = ["run_id", "outcome"]
    groups = log.groupBy(*keys).agg(F.count(nan_to_null("latency_ms")).alias("n"),
                                    F.max(nan_to_null("latency_ms")).alias("max_ms"))
    pct = exact_percentiles(log, keys, "latency_ms", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]).drop("m")
    return groups.join(pct, keys, "left").select(*keys, "n", "p50", "p95", "p99", "max_ms")


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles: one bounded-memory pass, no sort of the log."""
    return approx_percentiles(log_table(spark, data_dir), ["run_id"], "latency_ms", [0.5, 0.95, 0.99],
                              ["p50", "p95", "p99"], accuracy=1000).withColumnRenamed("m", "n")


def per_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_table(spark, data_dir).withColumn("minute", from_micros(F.floor(to_micros("ts") / 60_000_000) * 60_000_000))
    keys = ["run_id", "minute"]
    agg = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == M.HIT).alias("hits"))
    pct = exact_percentiles(log, keys, "latency_ms", [0.5, 0.95], ["p50", "p95"]).drop("m")
    return agg.join(pct, keys, "left").select(
        *keys, "events", "hits", guarded_ratio(F.col("hits"), F.col("events")).alias("hit_rate"),
        (F.col("events") / 60.0).alias("throughput"), "p50", "p95")


def key_popularity_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top-k keys per run. Each task ranks its own key counts first and passes on k of a run at
    most; the runs' totals are counted apart, so no task sees all keys of a run."""
    log = log_table(spark, data_dir)
    counts = log.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("run_id").orderBy(F.col("events").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = log.groupBy("run_id").agg(F.count(F.lit(1)).alias("_all"))
    return top.join(totals, "run_id").select(
        "run_id", F.col("rank").cast("int").alias("rank"), "key", "events", (F.col("events") / F.col("_all")).alias("share"))


def hit_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_table(spark, data_dir).withColumn("zone_id", M.key_part(F.col("key"), 1)).where(
        F.size(F.split(F.col("key"), ":", -1)) >= 3)
    counts = log.groupBy("run_id", "zone_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == M.HIT).alias("hits"))
    per_run = Window.partitionBy("run_id")
    return counts.select("run_id", "zone_id", "events", "hits",
                         guarded_ratio(F.col("hits"), F.col("events")).alias("hit_rate"),
                         (F.col("events") / F.sum("events").over(per_run)).alias("share"))


SLOT_SECONDS = 600


def warmup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "experiments").select("run_id", "started_at", "ended_at")
    runs_b = broadcast_if_small(runs)
    log = log_table(spark, data_dir).join(runs_b, "run_id").where(
        (F.col("ts") >= F.col("started_at")) & (F.col("ts") < F.col("ended_at")))
    slot = F.floor(micros_between(F.col("started_at"), F.col("ts")) / (SLOT_SECONDS * 1_000_000)).cast("int")
    counts = log.groupBy("run_id", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == M.HIT).alias("hits"))
    dur = micros_between(F.col("started_at"), F.col("ended_at"))
    last = (F.ceil(dur / (SLOT_SECONDS * 1_000_000)) - 1).cast("int")
    grid = runs.where(dur > 0).select("run_id", F.explode(F.sequence(F.lit(0), last)).alias("slot"))
    out = grid.join(counts, ["run_id", "slot"], "left")
    events, hits = F.coalesce("events", F.lit(0)).cast("long"), F.coalesce("hits", F.lit(0)).cast("long")
    return out.select("run_id", "slot", events.alias("events"), hits.alias("hits"),
                      guarded_ratio(hits, events).alias("hit_rate"))


def eviction_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.eviction_series(read_table(spark, data_dir, "eviction_samples"))


def cache_fill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "experiments").select("run_id", "cache_mb", "started_at")
    samples = read_table(spark, data_dir, "eviction_samples")
    first = samples.where(F.col("evicted_keys") > 0).groupBy("run_id").agg(F.min("sampled_at").alias("first_eviction_at"))
    out = runs.join(first, "run_id", "left").join(M.eviction_totals(samples), "run_id", "left")
    return out.select("run_id", "cache_mb", "first_eviction_at",
                      (seconds_between(F.col("started_at"), F.col("first_eviction_at")) / 60.0).alias("minutes_to_fill"),
                      F.coalesce("evictions", F.lit(0)).cast("long").alias("total_evicted"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "experiments").select("run_id", "cache_mb", "policy", "distribution", "ttl_s")
    rep = experiment_report(spark, data_dir)
    out = runs.join(rep, "run_id", "left").select(
        "run_id", "cache_mb", "policy", "distribution", "ttl_s",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"), F.coalesce("hit_rate", F.lit(0.0)).alias("hit_rate"),
        "p95", F.coalesce("eviction_rate", F.lit(0.0)).alias("eviction_rate"),
        F.coalesce("cache_efficiency", F.lit(0.0)).alias("cache_efficiency"))
    # One row per experiment: ranking within the settings groups is bounded by the run table.
    w = Window.partitionBy("distribution", "ttl_s").orderBy(F.col("hit_rate").desc())
    return out.withColumn("hit_rate_rank", F.rank().over(w).cast("int"))


KEY_PATTERN = r"^(Q[1-5]):([^:]*):conf=(-?[0-9]+\.[0-9]+)$"


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty-row counts per run from one grouping of the log on all its columns."""
    log = log_table(spark, data_dir)
    ids = zone_catalog(read_table(spark, data_dir, "zones")).select(F.col("zone_id").alias("_zid"))
    distinct = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_w"))
    zone = F.regexp_extract("key", KEY_PATTERN, 2)
    keyed = distinct.withColumn("_zone", F.when(F.col("key").rlike(KEY_PATTERN), zone))
    keyed = keyed.join(broadcast_if_small(ids), keyed["_zone"] == F.col("_zid"), "left")
    w, o, lat, src = F.col("_w"), F.col("outcome"), F.col("latency_ms"), F.col("source")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    mismatch = ((o == M.HIT) & ~src.eqNullSafe(F.lit("cache"))) | ((o == M.MISS) & ~src.eqNullSafe(F.lit("generador_respuestas")))
    return keyed.groupBy("run_id").agg(
        F.sum(w).cast("long").alias("rows"), (F.sum(w) - F.count(F.lit(1))).cast("long").alias("repeated"),
        total(~(o.isin(M.HIT, M.MISS)) | o.isNull()).alias("bad_outcome"), total(lat.isNull()).alias("null_latency"),
        total(F.isnan(lat)).alias("nan_latency"), total(lat >= 5000).alias("slow"), total(src.isNull()).alias("null_source"),
        total(F.coalesce(mismatch, F.lit(False))).alias("source_mismatch"), total(F.col("_zid").isNull()).alias("bad_key"))


def log_run_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows outside their run's window, quarantine them, and count per run."""
    runs = broadcast_if_small(read_table(spark, data_dir, "experiments").select("run_id", "started_at", "ended_at"))
    labelled = log_table(spark, data_dir).join(runs, "run_id", "left").withColumn(
        "reason", F.when(F.col("started_at").isNull(), F.lit("unknown_run"))
        .when(F.col("ts") < F.col("started_at"), F.lit("before_start")).when(F.col("ts") > F.col("ended_at"), F.lit("after_end")))
    out = work_path(spark, "log_quarantine")
    labelled.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason").write.parquet(out)
    r = F.col("reason")
    return labelled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(r == "unknown_run").alias("unknown_run"),
        F.count_if(r == "before_start").alias("before_start"), F.count_if(r == "after_end").alias("after_end"))


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of a run's events, with counts off by at most ``eps`` of them."""
    return M.frequent_keys(log_table(spark, data_dir), "run_id", "key", phi, eps).withColumnRenamed("events", "events_est")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent second implementation.

_LAT = "CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END"
_SPAN_S = "((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6)"

EVICTION_TOTALS_CTE = """
ev AS (
    SELECT run_id, CAST(sum(CASE WHEN nxt IS NULL OR nxt < evicted_keys THEN evicted_keys ELSE 0 END) AS BIGINT)
           AS evictions
    FROM (SELECT run_id, evicted_keys, lead(evicted_keys) OVER (PARTITION BY run_id ORDER BY sampled_at) AS nxt
          FROM eviction_samples WHERE evicted_keys IS NOT NULL)
    GROUP BY run_id
)"""

EXPERIMENT_REPORT_SQL = f"""
WITH {EVICTION_TOTALS_CTE},
agg AS (
    SELECT run_id, count(*) AS total,
           count(*) FILTER (WHERE outcome = 'HIT') AS hits, count(*) FILTER (WHERE outcome = 'MISS') AS misses,
           {_SPAN_S} AS span,
           quantile_cont({_LAT}, 0.5) AS p50, quantile_cont({_LAT}, 0.95) AS p95,
           avg({_LAT}) FILTER (WHERE outcome = 'HIT') AS mh, avg({_LAT}) FILTER (WHERE outcome = 'MISS') AS mm
    FROM request_log GROUP BY run_id
),
rep AS (
    SELECT agg.run_id, total, hits, misses,
           CASE WHEN total > 0 THEN hits::DOUBLE / total ELSE 0.0 END AS hit_rate,
           CASE WHEN span > 0 THEN total / span ELSE 0.0 END AS throughput, p50, p95,
           CASE WHEN span / 60.0 > 0 THEN coalesce(ev.evictions, 0) / (span / 60.0) ELSE 0.0 END AS eviction_rate,
           CASE WHEN hits > 0 THEN mh ELSE 0.0 END AS t_cache,
           CASE WHEN misses > 0 THEN mm ELSE 0.0 END AS t_db
    FROM agg LEFT JOIN ev ON agg.run_id = ev.run_id
)
SELECT *, CASE WHEN total > 0 THEN (hits * t_cache - misses * t_db) / total ELSE 0.0 END AS cache_efficiency
FROM rep
"""

# The CSV round trip must not change the report.
CSV_LOG_REPORT_SQL = EXPERIMENT_REPORT_SQL

LOG_DEDUP_SQL = "SELECT DISTINCT * FROM request_log"

MERGE_LOG_BATCH_SQL = "SELECT DISTINCT * FROM request_log WHERE ts < TIMESTAMP '2026-03-10 00:00:00'"

LATENCY_BY_QUERY_TYPE_SQL = f"""
SELECT run_id, split_part(key, ':', 1) AS query_type, count(*) AS events,
       count(*) FILTER (WHERE outcome = 'HIT') AS hits, count(*) FILTER (WHERE outcome = 'MISS') AS misses,
       CASE WHEN count(*) FILTER (WHERE outcome = 'HIT') > 0
            THEN avg({_LAT}) FILTER (WHERE outcome = 'HIT') ELSE 0.0 END AS t_cache,
       CASE WHEN count(*) FILTER (WHERE outcome = 'MISS') > 0
            THEN avg({_LAT}) FILTER (WHERE outcome = 'MISS') ELSE 0.0 END AS t_db,
       quantile_cont({_LAT}, 0.5) AS p50, quantile_cont({_LAT}, 0.95) AS p95
FROM request_log GROUP BY 1, 2
"""

LATENCY_PERCENTILES_BY_OUTCOME_SQL = f"""
SELECT run_id, outcome, count({_LAT}) AS n, quantile_cont({_LAT}, 0.5) AS p50,
       quantile_cont({_LAT}, 0.95) AS p95, quantile_cont({_LAT}, 0.99) AS p99, max({_LAT}) AS max_ms
FROM request_log WHERE outcome IN ('HIT', 'MISS') GROUP BY 1, 2
"""

PER_MINUTE_METRICS_SQL = f"""
SELECT run_id, date_trunc('minute', ts) AS minute, count(*) AS events,
       count(*) FILTER (WHERE outcome = 'HIT') AS hits,
       count(*) FILTER (WHERE outcome = 'HIT')::DOUBLE / count(*) AS hit_rate, count(*) / 60.0 AS throughput,
       quantile_cont({_LAT}, 0.5) AS p50, quantile_cont({_LAT}, 0.95) AS p95
FROM request_log GROUP BY 1, 2
"""

KEY_POPULARITY_TOPK_SQL = """
SELECT run_id, CAST(rank AS INTEGER) AS rank, key, events, events::DOUBLE / run_rows AS share
FROM (SELECT run_id, key, events, sum(events) OVER (PARTITION BY run_id) AS run_rows,
             row_number() OVER (PARTITION BY run_id ORDER BY events DESC, key ASC) AS rank
      FROM (SELECT run_id, key, count(*) AS events FROM request_log GROUP BY 1, 2))
WHERE rank <= 20
"""

HIT_RATE_BY_ZONE_SQL = """
SELECT run_id, zone_id, events, hits, hits::DOUBLE / events AS hit_rate,
       events::DOUBLE / sum(events) OVER (PARTITION BY run_id) AS share
FROM (SELECT run_id, split_part(key, ':', 2) AS zone_id, count(*) AS events,
             count(*) FILTER (WHERE outcome = 'HIT') AS hits
      FROM request_log WHERE len(string_split(key, ':')) >= 3 GROUP BY 1, 2)
"""

WARMUP_CURVE_SQL = """
WITH c AS (
    SELECT l.run_id, CAST(floor((epoch_us(l.ts) - epoch_us(e.started_at)) / 600000000.0) AS INTEGER) AS slot,
           count(*) AS events, count(*) FILTER (WHERE l.outcome = 'HIT') AS hits
    FROM request_log l JOIN experiments e ON l.run_id = e.run_id
    WHERE l.ts >= e.started_at AND l.ts < e.ended_at GROUP BY 1, 2
),
g AS (
    SELECT run_id, CAST(unnest(range(0, CAST(ceil((epoch_us(ended_at) - epoch_us(started_at)) / 600000000.0)
                                                AS BIGINT))) AS INTEGER) AS slot
    FROM experiments WHERE ended_at > started_at
)
SELECT g.run_id, g.slot, coalesce(c.events, 0) AS events, coalesce(c.hits, 0) AS hits,
       CASE WHEN coalesce(c.events, 0) > 0 THEN c.hits::DOUBLE / c.events ELSE 0.0 END AS hit_rate
FROM g LEFT JOIN c ON g.run_id = c.run_id AND g.slot = c.slot
"""

EVICTION_RATE_SERIES_SQL = """
SELECT run_id, from_at, to_at, CAST(CASE WHEN v < pv THEN v ELSE v - pv END AS BIGINT) AS evicted,
       CASE WHEN epoch_us(to_at) - epoch_us(from_at) > 0
            THEN (CASE WHEN v < pv THEN v ELSE v - pv END) / ((epoch_us(to_at) - epoch_us(from_at)) / 1e6 / 60.0)
            ELSE 0.0 END AS rate_per_min
FROM (SELECT run_id, lag(sampled_at) OVER w AS from_at, sampled_at AS to_at, lag(evicted_keys) OVER w AS pv,
             evicted_keys AS v
      FROM eviction_samples WHERE evicted_keys IS NOT NULL
      WINDOW w AS (PARTITION BY run_id ORDER BY sampled_at))
WHERE from_at IS NOT NULL
"""

CACHE_FILL_TIME_SQL = f"""
WITH {EVICTION_TOTALS_CTE},
f AS (SELECT run_id, min(sampled_at) AS first_eviction_at FROM eviction_samples WHERE evicted_keys > 0 GROUP BY 1)
SELECT e.run_id, e.cache_mb, f.first_eviction_at,
       (epoch_us(f.first_eviction_at) - epoch_us(e.started_at)) / 1e6 / 60.0 AS minutes_to_fill,
       coalesce(ev.evictions, 0) AS total_evicted
FROM experiments e LEFT JOIN f ON e.run_id = f.run_id LEFT JOIN ev ON e.run_id = ev.run_id
"""

RUN_COMPARISON_SQL = f"""
WITH report AS ({EXPERIMENT_REPORT_SQL}),
j AS (
    SELECT e.run_id, e.cache_mb, e.policy, e.distribution, e.ttl_s, coalesce(r.total, 0) AS total,
           coalesce(r.hit_rate, 0.0) AS hit_rate, r.p95, coalesce(r.eviction_rate, 0.0) AS eviction_rate,
           coalesce(r.cache_efficiency, 0.0) AS cache_efficiency
    FROM experiments e LEFT JOIN report r ON e.run_id = r.run_id
)
SELECT j.*, CAST(1 + (SELECT count(*) FROM j j2 WHERE j2.distribution = j.distribution AND j2.ttl_s = j.ttl_s
                                              AND j2.hit_rate > j.hit_rate) AS INTEGER) AS hit_rate_rank
FROM j
"""

LOG_QUALITY_REPORT_SQL = f"""
WITH cat AS (
    SELECT zone_id FROM zones z
    WHERE zone_id IS NOT NULL
      AND (SELECT count(*) FROM zones z2 WHERE z2.zone_id = z.zone_id) = 1
      AND lat_min IS NOT NULL AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL
      AND NOT isnan(lat_min) AND NOT isnan(lat_max) AND NOT isnan(lon_min) AND NOT isnan(lon_max)
      AND lat_min <= lat_max AND lon_min <= lon_max
      AND (area_km2 IS NULL OR (NOT isnan(area_km2) AND area_km2 > 0))
),
d AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1),
k AS (
    SELECT l.*, CASE WHEN regexp_matches(key, '{KEY_PATTERN}') THEN regexp_extract(key, '{KEY_PATTERN}', 2) END AS z
    FROM request_log l
)
SELECT k.run_id, count(*) AS rows, count(*) - any_value(d.n) AS repeated,
       count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('HIT', 'MISS')) AS bad_outcome,
       count(*) FILTER (WHERE latency_ms IS NULL) AS null_latency,
       count(*) FILTER (WHERE isnan(latency_ms)) AS nan_latency,
       count(*) FILTER (WHERE latency_ms >= 5000) AS slow,
       count(*) FILTER (WHERE source IS NULL) AS null_source,
       count(*) FILTER (WHERE (outcome = 'HIT' AND source IS DISTINCT FROM 'cache')
                           OR (outcome = 'MISS' AND source IS DISTINCT FROM 'generador_respuestas')) AS source_mismatch,
       count(*) FILTER (WHERE z IS NULL OR z NOT IN (SELECT zone_id FROM cat)) AS bad_key
FROM k JOIN d ON k.run_id IS NOT DISTINCT FROM d.run_id
GROUP BY k.run_id
"""

LOG_RUN_WINDOW_CHECK_SQL = """
SELECT l.run_id, count(*) AS rows,
       count(*) FILTER (WHERE e.run_id IS NULL) AS unknown_run,
       count(*) FILTER (WHERE e.run_id IS NOT NULL AND l.ts < e.started_at) AS before_start,
       count(*) FILTER (WHERE e.run_id IS NOT NULL AND l.ts >= e.started_at AND l.ts > e.ended_at) AS after_end
FROM request_log l LEFT JOIN experiments e ON l.run_id = e.run_id
GROUP BY l.run_id
"""

MISS_LATENCY_BY_QUERY_TYPE_SQL = f"""
SELECT run_id, split_part(key, ':', 1) AS query_type, count(*) AS misses, avg({_LAT}) AS mean_ms,
       quantile_cont({_LAT}, 0.5) AS p50, quantile_cont({_LAT}, 0.95) AS p95
FROM request_log WHERE outcome = 'MISS' AND split_part(key, ':', 1) IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5')
GROUP BY 1, 2
"""

_ENRICHED_CTE = f"""{CATALOG_CTE},
enriched AS (
    SELECT l.ts, l.run_id, l.outcome, l.key, {_LAT} AS latency_ms, l.source,
           CASE WHEN split_part(key, ':', 1) IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN split_part(key, ':', 1) END AS query_type,
           cat.zone_id,
           CASE WHEN regexp_full_match(split_part(key, ':', 3), 'conf=[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(substr(split_part(key, ':', 3), 6) AS DOUBLE) END AS confidence_min,
           e.cache_mb, e.policy, e.distribution, e.ttl_s
    FROM request_log l LEFT JOIN cat ON cat.zone_id = split_part(l.key, ':', 2)
    LEFT JOIN experiments e ON e.run_id = l.run_id
)"""

ENRICH_REQUEST_LOG_SQL = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

PRELOAD_PLAN_SQL = f"""
WITH {_ENRICHED_CTE},
per_run AS (SELECT run_id, count(*) AS total FROM request_log GROUP BY 1),
candidates AS (
    SELECT run_id, key, any_value(cache_mb) AS cache_mb, count(*) AS events,
           CASE any_value(query_type) WHEN 'Q5' THEN 300000 WHEN 'Q2' THEN 100000 WHEN 'Q3' THEN 100000 ELSE 50000 END AS bytes
    FROM enriched WHERE query_type IS NOT NULL AND zone_id IS NOT NULL AND confidence_min IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(bytes) OVER best AS upto, sum(events) OVER best AS served
    FROM candidates WINDOW best AS (PARTITION BY run_id ORDER BY events / bytes DESC, key)
)
SELECT run_id, CAST(rank AS INT) AS rank, key, events, CAST(bytes AS BIGINT) AS bytes, served / total AS coverage
FROM ranked JOIN per_run USING (run_id) WHERE upto <= cache_mb * 1048576::BIGINT
"""

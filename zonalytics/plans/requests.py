"""Ready-made jobs over the received request table (``requests.parquet``) with the zone
catalog and footprints of the same folder.

Every job first reduces redelivered copies to one row per request_id and decodes each
body once; validity, keys and answers all come from that one decoded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import seconds_between
from zonalytics.functions.quantiles import exact_percentiles
from zonalytics.functions.zipf import folded_zipf_weights
from zonalytics.operators import requests as R
from zonalytics.operators import sampling as S
from zonalytics.operators.tracing import traced_requests
from zonalytics.operators.zonal import CLIENT_THRESHOLDS, zone_confidence_counts
from zonalytics.plans.logs import log_table
from zonalytics.plans.zonal import catalog, footprint_points
from zonalytics.session import work_path
from zonalytics.sources.tables import read_table


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests", R.REQUEST_COLUMNS)


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with their parsed fields and first error."""
    return R.validate(R.distinct_requests(request_table(spark, data_dir)), catalog(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(spark, data_dir).where(F.col("error").isNull())


VALIDATED_COLUMNS = ["request_id", "run_id", "query_type", "zone_id", "zone_id_b", "confidence_min", "bins", "error"]


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct requests split by validity (``status=valid`` and
    ``status=quarantine``, the latter keeping the body) in one pass, and return them."""
    checked = checked_requests(spark, data_dir)
    status = F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    out = work_path(spark, "validated_requests")
    checked.select(*VALIDATED_COLUMNS, F.when(F.col("error").isNotNull(), F.col("body")).alias("body"),
                   status.alias("status")).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).select(*VALIDATED_COLUMNS)


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.with_keys(valid_requests(spark, data_dir)).select("request_id", "key", "ref_key")


def trace_requests(spark: SparkSession, data_dir: str, timeout_s: float = 10) -> DataFrame:
    """The log event that recorded each valid request, by its original key; null if none did in time."""
    requests = R.with_keys(valid_requests(spark, data_dir)).select("request_id", "run_id", F.col("ref_key").alias("key"), "received_at")
    return traced_requests(requests, log_table(spark, data_dir).dropDuplicates(), timeout_s)


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request table with one row per request_id and return it."""
    out = work_path(spark, "requests_dedup")
    R.distinct_requests(request_table(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select(*R.REQUEST_COLUMNS)


def request_delivery_delay(spark: SparkSession, data_dir: str, late_s: float = 30.0) -> DataFrame:
    d = R.distinct_requests(request_table(spark, data_dir)).select(
        "run_id", seconds_between(F.col("ts"), F.col("received_at")).alias("delay"))
    agg = d.groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"),
                                  F.count_if(F.col("delay") > float(late_s)).alias("late"),
                                  F.max("delay").alias("max_delay_s"))
    pct = exact_percentiles(d, ["run_id"], "delay", [0.5, 0.95], ["p50_delay_s", "p95_delay_s"]).drop("m")
    return agg.join(pct, "run_id", "left").select("run_id", "requests", "late", "max_delay_s", "p50_delay_s",
                                                  "p95_delay_s")


def request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = valid_requests(spark, data_dir).groupBy("run_id", "query_type").agg(F.count(F.lit(1)).alias("requests"))
    # One row per (run, type): the per-run window holds at most five rows.
    run_total = F.sum("requests").over(Window.partitionBy("run_id"))
    return counts.select("run_id", "query_type", "requests", (F.col("requests") / run_total).alias("share"))


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    per = checked_requests(spark, data_dir).groupBy("run_id", "error").agg(F.count(F.lit(1)).alias("requests"))
    run_total = F.sum("requests").over(Window.partitionBy("run_id"))
    return per.select("run_id", "error", "requests", (F.col("requests") / run_total).alias("share")) \
        .where(F.col("error").isNotNull())


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short keys that stand for more than one complete key within a run. The distinct
    count first collapses rows to distinct (run, ref_key, key) map-side, so a hot key adds
    one row per task to the shuffle."""
    keyed = R.with_keys(valid_requests(spark, data_dir))
    agg = keyed.groupBy("run_id", "ref_key").agg(F.count_distinct("key").alias("variants"),
                                                 F.count(F.lit(1)).alias("requests"))
    return agg.where(F.col("variants") > 1).select("run_id", "ref_key", "variants", "requests")


def zone_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed zone shares of valid requests beside the shares the run's distribution
    predicts (folded Zipf over zones ordered by number, or uniform)."""
    zones = catalog(spark, data_dir)
    runs = read_table(spark, data_dir, "experiments", ["run_id", "distribution", "zipf_s"])
    counts = valid_requests(spark, data_dir).groupBy("run_id", "zone_id").agg(F.count(F.lit(1)).alias("_c"))
    s = F.when(F.col("distribution") == "zipf", F.col("zipf_s")).otherwise(F.lit(0.0))
    grid = folded_zipf_weights(runs.select("run_id", s.alias("s")), zones, ["run_id"])
    out = grid.join(counts, ["run_id", "zone_id"], "left").select(
        "run_id", "zone_id", F.coalesce("_c", F.lit(0)).cast("long").alias("requests"), "p")
    per_run = Window.partitionBy("run_id")
    total = F.sum("requests").over(per_run)
    return out.select("run_id", "zone_id", "requests",
                      F.when(total > 0, F.col("requests") / total).otherwise(F.lit(0.0)).alias("share"),
                      F.col("p").alias("expected_share"))


ANSWER_OUTPUT = ["request_id", "query_type", "zone_id", "zone_id_b", "confidence_min", "bins", "error", "count", "n",
                 "avg_area", "total_area", "density", "zone_a", "zone_b", "winner", "distribution", "response"]


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.answer_requests(request_table(spark, data_dir), footprint_points(spark, data_dir),
                             catalog(spark, data_dir))


def answer_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct request, write the responses table and return it.

    The decoded requests and the footprints reduced to (zone, confidence) counts are
    each written once first: the answer plan reads both several times (parameter
    tuples, probes, the final join), and each read would otherwise scan and shuffle
    the request table or the footprints again."""
    out = work_path(spark, "responses")
    zones = catalog(spark, data_dir)
    points = footprint_points(spark, data_dir)
    checked_requests(spark, data_dir).write.parquet(f"{out}/checked")
    zone_confidence_counts(points, zones).write.parquet(f"{out}/counts")
    answered = R.answer_checked(spark.read.parquet(f"{out}/checked"), points, zones,
                                spark.read.parquet(f"{out}/counts"))
    answered.select(*ANSWER_OUTPUT).write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response text of every distinct request, from the written answers table, so
    the request table and the footprints are each scanned once."""
    return answer_request_table(spark, data_dir).select("request_id", "response")


WARM_TYPES = ["Q1", "Q2", "Q3", "Q5"]
WARM_BINS = 5


def warm_params(zones: DataFrame) -> DataFrame:
    """Every single-zone request the load client can send: Q1, Q2, Q3 and five-bin Q5
    for each catalog zone at each client threshold."""
    c = F.col
    types = F.array(*[F.lit(t) for t in WARM_TYPES])
    ts = F.array(*[F.lit(float(t)) for t in CLIENT_THRESHOLDS])
    return zones.select("zone_id", F.explode(types).alias("query_type")).select(
        "query_type", "zone_id", F.lit(None).cast("string").alias("zone_id_b"),
        F.explode(ts).alias("confidence_min"),
        F.when(c("query_type") == "Q5", F.lit(WARM_BINS)).cast("int").alias("bins"))


def warm_results(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = catalog(spark, data_dir)
    ans = R.answer_params(footprint_points(spark, data_dir), zones, warm_params(zones))
    c = F.col
    key = R.complete_key(c("query_type"), c("zone_id"), c("zone_id_b"), c("confidence_min"), c("bins"))
    return ans.select(key.alias("key"), "query_type", "zone_id", "confidence_min", "count", "n", "avg_area",
                      "total_area", "density", "distribution")


def sample_keys(spark: SparkSession, data_dir: str, distribution: str = "zipf", s: float = 1.2,
                seed: int = 0) -> DataFrame:
    """A seeded zone for every distinct request id, drawn over the catalog."""
    ids = request_table(spark, data_dir).select("request_id").distinct()
    return S.sample_zones(ids, "request_id", catalog(spark, data_dir), distribution, s, seed)


def generate_requests(spark: SparkSession, data_dir: str, n: int | None = None, distribution: str = "zipf",
                      seed: int = 0) -> DataFrame:
    """A synthetic request table of ``n`` rows in the load client's mix over the folder's
    catalog; without ``n``, as many as the folder's request table has."""
    if n is None:
        n = request_table(spark, data_dir).count()
    return S.generate_requests(spark, n, catalog(spark, data_dir), distribution, seed=seed)


# Exponent search: a grid over [0, 5], then two finer grids around the best value.
FIT_RANGE = (0.0, 5.0)
FIT_STEPS = (0.01, 0.0001, 0.000001)


def _log_likelihood(grid: DataFrame, zones: DataFrame, counts: DataFrame) -> DataFrame:
    w = folded_zipf_weights(grid, zones, ["run_id"])
    j = w.join(counts, ["run_id", "zone_id"], "left")
    return j.groupBy("run_id", "s").agg(F.sum(F.coalesce("_c", F.lit(0)) * F.log(F.col("p"))).alias("ll"))


def zipf_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood folded-Zipf exponent of each run's zone counts. The per-run
    zone counts (runs x zones rows) are small; each grid stage scores a few hundred
    exponents per run and keeps the best (ties to the smaller exponent, so a flat
    likelihood gives the uniform case 0)."""
    zones = catalog(spark, data_dir)
    counts = valid_requests(spark, data_dir).groupBy("run_id", "zone_id").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("run_id").agg(F.sum("_c").cast("long").alias("requests"))
    lo, hi = FIT_RANGE
    centre = totals.select("run_id", F.lit((lo + hi) / 2).alias("_s0"))
    half = (hi - lo) / 2
    best = None
    for step in FIT_STEPS:
        n = int(round(half / step))
        grid = centre.select("run_id", "_s0", F.explode(F.sequence(F.lit(-n), F.lit(n))).alias("_k")).select(
            "run_id", (F.col("_s0") + F.col("_k") * F.lit(step)).alias("s"))
        grid = grid.where((F.col("s") >= lo - 1e-12) & (F.col("s") <= hi + 1e-12)).select(
            "run_id", F.least(F.greatest(F.col("s"), F.lit(lo)), F.lit(hi)).alias("s")).distinct()
        ll = _log_likelihood(grid, zones, counts)
        best = ll.groupBy("run_id").agg(F.max_by(F.struct("s", "ll"), F.struct("ll", -F.col("s"))).alias("_b")) \
            .select("run_id", "_b.s", "_b.ll")
        centre = best.select("run_id", F.col("s").alias("_s0"))
        half = step
    return totals.join(best, "run_id").select("run_id", "requests", F.col("s").alias("s_hat"),
                                              F.col("ll").alias("log_likelihood"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

ZONE_IDS_CTE = """
cat AS (
    SELECT zone_id FROM zones z
    WHERE zone_id IS NOT NULL AND (SELECT count(*) FROM zones z2 WHERE z2.zone_id = z.zone_id) = 1
      AND lat_min IS NOT NULL AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL
      AND NOT isnan(lat_min) AND NOT isnan(lat_max) AND NOT isnan(lon_min) AND NOT isnan(lon_max)
      AND lat_min <= lat_max AND lon_min <= lon_max
      AND (area_km2 IS NULL OR (NOT isnan(area_km2) AND area_km2 > 0))
)"""

# Decoding and validation: a JSON null counts as absent; thresholds may be numbers or
# numeric text; Q5 bins must be a positive JSON integer.
CHECKED_CTE = f"""
{ZONE_IDS_CTE},
d AS (
    SELECT request_id, arg_min(run_id, (received_at, body)) AS run_id, arg_min(ts, (received_at, body)) AS ts,
           min(received_at) AS received_at, arg_min(body, (received_at, body)) AS body
    FROM requests GROUP BY request_id
),
j AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                   ELSE false END AS ok FROM d
),
f AS (
    SELECT request_id, run_id, ts, received_at, body, ok,
           CASE WHEN ok THEN json_extract_string(body, '$.tipo') END AS tipo,
           CASE WHEN ok THEN json_extract_string(body, '$.zona_id') END AS zona,
           CASE WHEN ok THEN json_extract_string(body, '$.zona_id_b') END AS zona_b,
           CASE WHEN ok THEN json_type(body, '$.params.confidence_min') END AS ct,
           CASE WHEN ok THEN json_extract_string(body, '$.params.confidence_min') END AS cs,
           CASE WHEN ok THEN json_type(body, '$.params.bins') END AS bt,
           CASE WHEN ok THEN json_extract_string(body, '$.params.bins') END AS bs
    FROM j
),
g AS (
    SELECT *,
           ct IS NULL OR ct = 'NULL' AS c_absent,
           CASE WHEN ct IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(cs AS DOUBLE)
                WHEN ct = 'VARCHAR' THEN TRY_CAST(cs AS DOUBLE) END AS c_num,
           CASE WHEN bt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(bs AS BIGINT) END AS b_num
    FROM f
),
checked AS (
    SELECT request_id, run_id, ts, received_at, body,
           CASE WHEN ok THEN tipo END AS query_type,
           CASE WHEN ok THEN zona END AS zone_id,
           CASE WHEN ok AND tipo = 'Q4' THEN zona_b END AS zone_id_b,
           CASE WHEN ok THEN (CASE WHEN c_absent THEN 0.0 ELSE c_num END) END AS confidence_min,
           CASE WHEN ok AND tipo = 'Q5' THEN
                (CASE WHEN bt IS NULL OR bt = 'NULL' THEN 5
                      WHEN b_num BETWEEN 1 AND 2147483647 THEN b_num END) END::INTEGER AS bins,
           CASE WHEN NOT ok THEN 'malformed_request'
                WHEN zona IS NULL OR zona NOT IN (SELECT zone_id FROM cat) THEN 'invalid_zone'
                WHEN tipo IS NULL OR tipo NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN 'invalid_type'
                WHEN tipo = 'Q4' AND (zona_b IS NULL OR zona_b NOT IN (SELECT zone_id FROM cat)) THEN 'invalid_zone_b'
                WHEN NOT c_absent AND c_num IS NULL THEN 'invalid_confidence'
                WHEN tipo = 'Q5' AND NOT (bt IS NULL OR bt = 'NULL') AND (b_num IS NULL OR b_num < 1
                     OR b_num > 2147483647) THEN 'invalid_bins'
           END AS error,
           CASE WHEN c_absent THEN '0.0' ELSE cs END AS conf_sent
    FROM g
)"""

VALIDATE_REQUESTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT request_id, run_id, query_type, zone_id, zone_id_b, confidence_min, bins, error FROM checked
"""

DEDUP_REQUESTS_SQL = """
SELECT request_id, arg_min(run_id, (received_at, body)) AS run_id, arg_min(ts, (received_at, body)) AS ts,
       min(received_at) AS received_at, arg_min(body, (received_at, body)) AS body
FROM requests GROUP BY request_id
"""

REQUEST_DELIVERY_DELAY_SQL = """
WITH d AS (
    SELECT request_id, arg_min(run_id, (received_at, body)) AS run_id,
           (epoch_us(min(received_at)) - epoch_us(arg_min(ts, (received_at, body)))) / 1e6 AS delay
    FROM requests GROUP BY request_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late,
       max(delay) AS max_delay_s, quantile_cont(delay, 0.5) AS p50_delay_s, quantile_cont(delay, 0.95) AS p95_delay_s
FROM d GROUP BY run_id
"""

REQUEST_MIX_SQL = f"""
WITH {CHECKED_CTE},
c AS (SELECT run_id, query_type, count(*) AS requests FROM checked WHERE error IS NULL GROUP BY run_id, query_type)
SELECT run_id, query_type, CAST(requests AS BIGINT) AS requests,
       requests / sum(requests) OVER (PARTITION BY run_id) AS share
FROM c
"""

REQUEST_ERROR_SUMMARY_SQL = f"""
WITH {CHECKED_CTE},
c AS (SELECT run_id, error, count(*) AS requests FROM checked GROUP BY run_id, error),
s AS (SELECT run_id, error, requests, requests / sum(requests) OVER (PARTITION BY run_id) AS share FROM c)
SELECT run_id, error, CAST(requests AS BIGINT) AS requests, share FROM s WHERE error IS NOT NULL
"""

KEY_COLLISION_AUDIT_SQL = f"""
WITH {CHECKED_CTE},
k AS (
    SELECT run_id,
           query_type || ':' || zone_id || ':conf=' || conf_sent AS ref_key,
           query_type || ':' || zone_id || ':conf=' || CAST(confidence_min AS VARCHAR)
             || CASE WHEN query_type = 'Q4' THEN ':b=' || zone_id_b
                     WHEN query_type = 'Q5' THEN ':bins=' || CAST(bins AS VARCHAR) ELSE '' END AS key
    FROM checked WHERE error IS NULL
)
SELECT run_id, ref_key, CAST(count(DISTINCT key) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS requests
FROM k GROUP BY run_id, ref_key HAVING count(DISTINCT key) > 1
"""

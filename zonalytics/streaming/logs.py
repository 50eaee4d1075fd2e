"""Streaming jobs over the request log and the metric posts.

* ``ingest_posts``: posted JSON events become log rows (undecodable posts quarantined).
* ``log_report``: the per-run experiment report, kept current batch by batch.
* ``window_metrics``: one-minute event-time windows, each emitted once when final.
* ``top_keys``: the five most requested keys per five-minute window.
* ``ttl_periods``: fixed-lifetime periods with per-key state across batches.

The windowed jobs share one lateness rule: a row more than ``lateness_s`` before the
largest event time of earlier batches goes to a side output and counts nowhere else. A
window (or period) is final once its end is at most the new largest time minus the
lateness, because every later on-time row is at or after that point; final ones are
emitted, the rest are carried as state. The final result of a job is what it emitted
plus what its last state holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import from_micros, nan_to_null, to_micros
from zonalytics.functions.quantiles import bucketed_values, percentile_ranks, percentiles_at
from zonalytics.operators import metrics as M
from zonalytics.operators.expiry import period_starts
from zonalytics.plans.logs import REPORT_COLUMNS
from zonalytics.sources.logs import LOG_COLUMNS
from zonalytics.streaming.micro import (commit_watermark, latest_state, read_outputs, read_state, run_to_end,
                                        split_late, write_batch)

US = 1_000_000
LOG_SCHEMA = "ts timestamp_ntz, run_id string, outcome string, key string, latency_ms double, source string"
POST_SCHEMA = "received_at timestamp_ntz, run_id string, body string"


def _window_start(ts: Column, width_s: int) -> Column:
    w = F.lit(int(width_s) * US)
    return from_micros(F.floor(to_micros(ts) / w) * w)


# ---------------------------------------------------------------------------------------
# Metric post ingest.


def ingest_posts(posts: DataFrame, root: str) -> None:
    """Append decodable posts as log rows to ``root/request_log`` and the rest to
    ``root/quarantine``, stamping each row with its arrival time."""
    from zonalytics.plans.posts import split_posts

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_posts(batch)
        write_batch(good, f"{root}/request_log", batch_id)
        write_batch(bad, f"{root}/quarantine", batch_id)

    run_to_end(posts, root, handle)


def ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_outputs(spark, f"{root}/request_log", LOG_SCHEMA),
            read_outputs(spark, f"{root}/quarantine", POST_SCHEMA))


# ---------------------------------------------------------------------------------------
# The experiment report.


TOTALS_STATE = ("run_id string, total long, hits long, misses long, first_ts timestamp_ntz, last_ts timestamp_ntz, "
                "hit_latency double, hit_latencies long, miss_latency double, miss_latencies long")
BUCKET_STATE = "run_id string, _b int, _c long"
VALUES = "run_id string, _b int, _v double, _w long"
# Buckets named one by one when stored latencies are read; beyond that, all are read.
NAMED_BUCKETS = 1000


def log_report(log: DataFrame, root: str, evictions: DataFrame) -> None:
    """Keep ``root/report`` current: each batch adds a row for every run it touched.

    The state has one row of totals per run, and the number of latencies per run and
    magnitude, which doesn't grow with the stream. Batches also store how often each latency
    occurred, sorted by magnitude. The state tells in which magnitudes a run's percentiles
    lie, so a batch reads only the stored latencies around them, and they stay exact."""
    spark, by = log.sparkSession, ["run_id"]
    qs, names = list(M.REPORT_PERCENTILES.values()), list(M.REPORT_PERCENTILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LOG_COLUMNS).persist()
        new = M.log_totals(batch, by)
        before = read_state(spark, f"{root}/totals", batch_id, TOTALS_STATE)
        touched = F.max("_new").alias("_new")
        totals = before.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True))) \
            .groupBy(*by).agg(*[add(c).alias(c) for c, add in M.TOTALS.items()], touched).persist()
        write_batch(totals.drop("_new"), f"{root}/totals", batch_id)

        values = bucketed_values(batch, by, "latency_ms").groupBy(*by, "_b", "_v").agg(F.count(F.lit(1)).alias("_w"))
        write_batch(values.sort("_b"), f"{root}/latencies", batch_id)
        added = read_outputs(spark, f"{root}/latencies", VALUES, only=[batch_id]).groupBy(*by, "_b").agg(F.sum("_w").alias("_c"))
        write_batch(read_state(spark, f"{root}/magnitudes", batch_id, BUCKET_STATE).unionByName(added)
                    .groupBy(*by, "_b").agg(F.sum("_c").alias("_c")), f"{root}/magnitudes", batch_id)

        changed = totals.where("_new").drop("_new")
        magnitudes = latest_state(spark, f"{root}/magnitudes", BUCKET_STATE, batch_id).join(changed.select(*by), by, "left_semi")
        spots = percentile_ranks(magnitudes, by, qs)
        stored = read_outputs(spark, f"{root}/latencies", VALUES, batch_id)
        wanted = [r["_b"] for r in spots.select("_b").distinct().limit(NAMED_BUCKETS + 1).collect()]
        if len(wanted) <= NAMED_BUCKETS:
            stored = stored.where(F.col("_b").isin(wanted))
        report = M.report_of(changed, percentiles_at(stored, spots, by, qs, names), evictions, by).select(*REPORT_COLUMNS)
        write_batch(report.withColumn("_batch", F.lit(batch_id)), f"{root}/report", batch_id)
        totals.unpersist()
        batch.unpersist()

    run_to_end(log, root, handle)


def current_report(spark: SparkSession, root: str, schema) -> DataFrame:
    """Per run, the report row of the latest batch that touched it."""
    all_rows = read_outputs(spark, f"{root}/report", schema)
    w = Window.partitionBy("run_id").orderBy(F.col("_batch").desc())
    return all_rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


# ---------------------------------------------------------------------------------------
# Windowed counts.

WINDOW_STATE = ("run_id string, window_start timestamp_ntz, events long, hits long, misses long, "
                "lat_sum double, lat_n long")
WINDOW_OUT = ("run_id string, window_start timestamp_ntz, window_end timestamp_ntz, events long, hits long, "
              "misses long, mean_latency double")


def _window_final(df: DataFrame, width_s: int) -> DataFrame:
    return df.select("run_id", "window_start",
                     F.timestamp_add("SECOND", F.lit(int(width_s)), F.col("window_start")).alias("window_end"),
                     "events", "hits", "misses",
                     F.when(F.col("lat_n") > 0, F.col("lat_sum") / F.col("lat_n")).alias("mean_latency"))


def window_metrics(log: DataFrame, root: str, lateness_s: float = 600, width_s: int = 60) -> None:
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok, new_max = split_late(spark, root, batch, batch_id, "ts", lateness_s)
        lat = nan_to_null("latency_ms")
        parts = ok.groupBy("run_id", _window_start(F.col("ts"), width_s).alias("window_start")).agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == M.HIT).alias("hits"),
            F.count_if(F.col("outcome") == M.MISS).alias("misses"), F.coalesce(F.sum(lat), F.lit(0.0)).alias("lat_sum"),
            F.count(lat).alias("lat_n"))
        merged = read_state(spark, f"{root}/open", batch_id, WINDOW_STATE).unionByName(parts) \
            .groupBy("run_id", "window_start").agg(*[F.sum(c).alias(c) for c in
                                                      ["events", "hits", "misses", "lat_sum", "lat_n"]])
        if new_max is not None:
            closed = to_micros(F.col("window_start")) + int(width_s) * US <= F.lit(new_max - int(lateness_s * US))
            write_batch(_window_final(merged.where(closed), width_s), f"{root}/emitted", batch_id)
            write_batch(merged.where(~closed), f"{root}/open", batch_id)
        commit_watermark(spark, root, batch_id, new_max)
        batch.unpersist()

    run_to_end(log, root, handle)


def window_result(spark: SparkSession, root: str, width_s: int = 60) -> DataFrame:
    emitted = read_outputs(spark, f"{root}/emitted", WINDOW_OUT)
    return emitted.unionByName(_window_final(latest_state(spark, f"{root}/open", WINDOW_STATE), width_s))


LATENCY_STATE = "run_id string, window_start timestamp_ntz, latency double, events long, hits long"
HIT_RATE_OUT = ("run_id string, window_start timestamp_ntz, window_end timestamp_ntz, events long, hits long, "
                "hit_rate double, p95 double")


def _hit_rates(counts: DataFrame, width_s: int) -> DataFrame:
    return counts.groupBy("run_id", "window_start").agg(
        F.sum("events").alias("events"), F.sum("hits").alias("hits"),
        F.percentile("latency", F.lit(0.95), F.col("events")).alias("p95"),
    ).select("run_id", "window_start", F.timestamp_add("SECOND", F.lit(int(width_s)), F.col("window_start")).alias("window_end"),
             "events", "hits", (F.col("hits") / F.col("events")).alias("hit_rate"), "p95")


def hit_rate_windows(log: DataFrame, root: str, lateness_s: float = 600, width_s: int = 60) -> None:
    """Hit rate and p95 latency per run and window, each emitted once no on-time row can
    change it. The state counts equal latencies of the open windows, so percentiles are
    exact and the state doesn't grow with the stream."""
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok, new_max = split_late(spark, root, batch, batch_id, "ts", lateness_s)
        parts = ok.select("run_id", _window_start(F.col("ts"), width_s).alias("window_start"),
                          nan_to_null("latency_ms").alias("latency"), F.lit(1).cast("long").alias("events"),
                          F.when(F.col("outcome") == M.HIT, 1).otherwise(0).cast("long").alias("hits"))
        merged = read_state(spark, f"{root}/open", batch_id, LATENCY_STATE).unionByName(parts) \
            .groupBy("run_id", "window_start", "latency").agg(F.sum("events").alias("events"), F.sum("hits").alias("hits"))
        if new_max is not None:
            closed = to_micros(F.col("window_start")) + int(width_s) * US <= F.lit(new_max - int(lateness_s * US))
            write_batch(_hit_rates(merged.where(closed), width_s), f"{root}/emitted", batch_id)
            write_batch(merged.where(~closed), f"{root}/open", batch_id)
        commit_watermark(spark, root, batch_id, new_max)
        batch.unpersist()

    run_to_end(log, root, handle)


def hit_rate_result(spark: SparkSession, root: str, width_s: int = 60) -> DataFrame:
    emitted = read_outputs(spark, f"{root}/emitted", HIT_RATE_OUT)
    return emitted.unionByName(_hit_rates(latest_state(spark, f"{root}/open", LATENCY_STATE), width_s))


TOP_STATE = "run_id string, window_start timestamp_ntz, key string, events long"
TOP_OUT = "run_id string, window_start timestamp_ntz, rank int, key string, events long"


def _top(df: DataFrame, k: int) -> DataFrame:
    # One window of one run: its distinct keys only.
    w = Window.partitionBy("run_id", "window_start").orderBy(F.col("events").desc(), F.col("key").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "run_id", "window_start", "rank", "key", "events")


def top_keys(log: DataFrame, root: str, lateness_s: float = 600, width_s: int = 300, k: int = 5) -> None:
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok, new_max = split_late(spark, root, batch, batch_id, "ts", lateness_s)
        parts = ok.groupBy("run_id", _window_start(F.col("ts"), width_s).alias("window_start"), "key").agg(
            F.count(F.lit(1)).alias("events"))
        merged = read_state(spark, f"{root}/open", batch_id, TOP_STATE).unionByName(parts) \
            .groupBy("run_id", "window_start", "key").agg(F.sum("events").alias("events"))
        if new_max is not None:
            closed = to_micros(F.col("window_start")) + int(width_s) * US <= F.lit(new_max - int(lateness_s * US))
            write_batch(_top(merged.where(closed), k), f"{root}/emitted", batch_id)
            write_batch(merged.where(~closed), f"{root}/open", batch_id)
        commit_watermark(spark, root, batch_id, new_max)
        batch.unpersist()

    run_to_end(log, root, handle)


def top_keys_result(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    emitted = read_outputs(spark, f"{root}/emitted", TOP_OUT)
    return emitted.unionByName(_top(latest_state(spark, f"{root}/open", TOP_STATE), k))


# ---------------------------------------------------------------------------------------
# Fixed-lifetime periods.

PERIOD_STATE = "run_id string, key string, ts timestamp_ntz, n long"
PERIOD_OUT = "run_id string, key string, period_start timestamp_ntz, period_end timestamp_ntz, events long"


def _periods(starts: DataFrame, ttl_s: int) -> DataFrame:
    per = starts.groupBy("run_id", "key", "_p0").agg(F.sum("_n").cast("long").alias("events"))
    return per.select("run_id", "key", from_micros(F.col("_p0")).alias("period_start"),
                      from_micros(F.col("_p0") + F.lit(int(ttl_s) * US)).alias("period_end"), "events")


def ttl_periods(log: DataFrame, root: str, ttl_s: int = 300, lateness_s: float = 600) -> None:
    """Periods of each (run, key), emitted once final. The state is the collapsed
    events of the periods that can still change (those ending after the new largest
    time minus the lateness); the scan restarts from them each batch, and their first
    event is always an opener, so labels equal a scan over all on-time rows."""
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok, new_max = split_late(spark, root, batch, batch_id, "ts", lateness_s)
        events = read_state(spark, f"{root}/open", batch_id, PERIOD_STATE).unionByName(
            ok.select("run_id", "key", "ts", F.lit(1).cast("long").alias("n")))
        starts = period_starts(events, ["run_id", "key"], "ts", [ttl_s], weight="n", large=None).persist()
        if new_max is not None:
            final = F.col("_p0") + int(ttl_s) * US <= F.lit(new_max - int(lateness_s * US))
            write_batch(_periods(starts.where(final), ttl_s), f"{root}/emitted", batch_id)
            write_batch(starts.where(~final).select("run_id", "key", from_micros(F.col("_t")).alias("ts"),
                                                    F.col("_n").alias("n")), f"{root}/open", batch_id)
        commit_watermark(spark, root, batch_id, new_max)
        starts.unpersist()
        batch.unpersist()

    run_to_end(log, root, handle)


def ttl_periods_result(spark: SparkSession, root: str, ttl_s: int = 300) -> DataFrame:
    emitted = read_outputs(spark, f"{root}/emitted", PERIOD_OUT)
    rest = period_starts(latest_state(spark, f"{root}/open", PERIOD_STATE), ["run_id", "key"], "ts", [ttl_s],
                         weight="n")
    return emitted.unionByName(_periods(rest, ttl_s))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_outputs(spark, f"{root}/late", LOG_SCHEMA)

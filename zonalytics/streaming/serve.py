"""Answering a stream of JSON requests with reuse of stored results (cache-aside).

Per micro-batch: copies of requests already answered in earlier batches are dropped,
bodies are validated, and each valid request gets its complete key. A request whose
(run, key) has a stored result from an earlier batch covering its ts is a HIT; among
the rest, the fixed-lifetime scan picks the requests that open a new result (MISS) and
those that reuse one opened earlier in the same batch (HIT). Answers come from the
footprints reduced once per job to (zone, confidence) counts, so a batch never rescans
the footprints. Responses, new stored results, log rows and the answered ids are each
written to the batch's own folder, so a replayed batch rewrites the same outputs.

A batch doesn't read all that came before it. Copies of a request share its ts, and a result
can only serve requests before it expires. So the job keeps, per earlier batch, the last ts
it answered and the last expiry it stored, and reads only batches that reach into the time
of the present requests. Requests that arrive very late are answered just as exactly; they
merely make their batch read further back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import to_micros
from zonalytics.functions.dimension import broadcast_if_small
from zonalytics.operators import requests as R
from zonalytics.operators.expiry import DEFAULT_TTL_S, period_starts
from zonalytics.operators.metrics import HIT, MISS, SOURCE_FOR
from zonalytics.operators.zonal import zone_confidence_counts
from zonalytics.streaming.micro import read_outputs, read_state, run_to_end, write_batch

US = 1_000_000
STORE_CELL_S = 3600

SERVE_OUT = ("request_id long, run_id string, key string, error string, outcome string, count long, "
             "density double, response string")
STORE_SCHEMA = "key string, run_id string, value string, written_at timestamp_ntz, expires_at timestamp_ntz"
LOG_SCHEMA = "ts timestamp_ntz, run_id string, outcome string, key string, latency_ms double, source string"
ANSWERED = "request_id long, ts timestamp_ntz"
# Per batch, the latest ts among its requests and the latest expiry among its new results.
REACH = "batch long, answered_until timestamp_ntz, stored_until timestamp_ntz"


def earlier_rows(spark: SparkSession, root: str, batch_id: int, first_ts: datetime | None) -> tuple[DataFrame, DataFrame]:
    """What earlier batches answered and stored, as far as it matters from ``first_ts`` on."""
    reach = [] if first_ts is None else read_state(spark, f"{root}/reach", batch_id, REACH).collect()
    answered = [r["batch"] for r in reach if r["answered_until"] is not None and r["answered_until"] >= first_ts]
    stored = [r["batch"] for r in reach if r["stored_until"] is not None and r["stored_until"] > first_ts]
    # A false literal tells the optimizer that there are no rows, so joins with them drop out of the plan.
    return (read_outputs(spark, f"{root}/answered", ANSWERED, only=answered)
            .where(F.lit(bool(answered)) & (F.col("ts") >= F.lit(first_ts))),
            read_outputs(spark, f"{root}/store", STORE_SCHEMA, only=stored)
            .where(F.lit(bool(stored)) & (F.col("expires_at") > F.lit(first_ts))))


def commit_reach(spark: SparkSession, root: str, batch_id: int, answered: datetime | None, stored: datetime | None) -> None:
    """Note how far the outputs of this batch reach."""
    own = spark.createDataFrame([(batch_id, answered, stored)], REACH)
    write_batch(read_state(spark, f"{root}/reach", batch_id, REACH).union(own).coalesce(1), f"{root}/reach", batch_id)


def covered_by_store(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Ids of requests with a stored result of their (run, key) live at their ts. Store
    rows are spread over the hourly cells they cover and requests fall in one cell, so
    the join is an equi-join on (run, key, cell) followed by the exact test."""
    cell = STORE_CELL_S * US
    s = store.select("run_id", "key", to_micros(F.col("written_at")).alias("_w"),
                     to_micros(F.col("expires_at")).alias("_e"))
    s = s.select("*", F.explode(F.sequence(F.floor(F.col("_w") / cell), F.floor((F.col("_e") - 1) / cell))).alias("_cell"))
    v = valid.select("request_id", "run_id", "key", to_micros(F.col("ts")).alias("_x")) \
        .withColumn("_cell", F.floor(F.col("_x") / cell))
    j = v.join(s, ["run_id", "key", "_cell"]).where((F.col("_w") <= F.col("_x")) & (F.col("_x") < F.col("_e")))
    return j.select("request_id").distinct()


def label_batch(valid: DataFrame, prior_store: DataFrame) -> DataFrame:
    """Valid requests (with key and ttl_s) labelled HIT or MISS in ts, then id, order."""
    hits = covered_by_store(valid, prior_store)
    rest = valid.join(hits, "request_id", "left_anti")
    starts = period_starts(rest, ["run_id", "key"], "ts", [F.col("ttl_s")], large=None)
    first_at = rest.groupBy("run_id", "key", to_micros(F.col("ts")).alias("_t")).agg(F.min("request_id").alias("_first"))
    openers = starts.where(F.col("_t") == F.col("_p0")).join(first_at, ["run_id", "key", "_t"]).select(
        F.col("_first").alias("request_id"), F.lit(True).alias("_opens"))
    out = valid.join(openers, "request_id", "left")
    return out.withColumn("outcome", F.when(F.col("_opens"), F.lit(MISS)).otherwise(F.lit(HIT))).drop("_opens")


def serve_requests(requests: DataFrame, root: str, points: DataFrame, zones: DataFrame, runs: DataFrame) -> None:
    """Run the serving stream to the end of its input, checkpointed under ``root``."""
    spark = requests.sparkSession
    counts_path = f"{root}/_footprint_counts"
    zone_confidence_counts(points, zones).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    ttl = broadcast_if_small(runs.select("run_id", F.col("ttl_s").cast("int").alias("_ttl")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = R.distinct_requests(batch.select(*R.REQUEST_COLUMNS)).persist()
        seen, prior = earlier_rows(spark, root, batch_id, reqs.agg(F.min("ts")).first()[0])
        new = reqs.join(seen.select("request_id"), "request_id", "left_anti")
        checked = R.validate(new, zones).drop("received_at", "body").persist()
        ok = checked.where(F.col("error").isNull())
        valid = R.with_keys(ok).join(ttl, "run_id", "left") \
            .withColumn("ttl_s", F.coalesce(F.col("_ttl"), F.lit(DEFAULT_TTL_S))).drop("_ttl")
        # Both are read several times; they hold a row for each distinct answer of the batch.
        params = ok.select(*R.PARAM_COLUMNS).distinct().persist()
        answers = R.answer_params(None, zones, params, counts).persist()
        ans = R.attach_answers(label_batch(valid, prior), answers).select(
            "request_id", "run_id", "ts", "key", "error", "outcome", "count", "density", "ttl_s",
            R.response_json().alias("response")).persist()
        ok_rows = ans.select("request_id", "run_id", "key", "error", "outcome", "count", "density", "response")
        bad_rows = checked.where(F.col("error").isNotNull()).select(
            "request_id", "run_id", F.lit(None).cast("string").alias("key"), "error", F.lit("ERROR").alias("outcome"),
            F.lit(None).cast("long").alias("count"), F.lit(None).cast("double").alias("density"),
            F.to_json(F.struct(F.col("error").alias("error"))).alias("response"))
        write_batch(ok_rows.unionByName(bad_rows), f"{root}/responses", batch_id)
        answered, stored = Observation(), Observation()
        write_batch(ans.where(F.col("outcome") == MISS).select(
            "key", "run_id", F.col("response").alias("value"), F.col("ts").alias("written_at"),
            F.timestamp_add("SECOND", F.col("ttl_s"), F.col("ts")).alias("expires_at"))
            .observe(stored, F.max("expires_at").alias("until")), f"{root}/store", batch_id)
        write_batch(ans.select("ts", "run_id", "outcome", "key", F.lit(None).cast("double").alias("latency_ms"),
                               F.when(F.col("outcome") == HIT, SOURCE_FOR[HIT]).otherwise(SOURCE_FOR[MISS])
                               .alias("source")), f"{root}/request_log", batch_id)
        write_batch(checked.select("request_id", "ts").observe(answered, F.max("ts").alias("until")),
                    f"{root}/answered", batch_id)
        commit_reach(spark, root, batch_id, answered.get["until"], stored.get["until"])
        for kept in (reqs, checked, params, answers, ans):
            kept.unpersist()

    run_to_end(requests, root, handle)


def served(spark: SparkSession, root: str) -> DataFrame:
    return read_outputs(spark, f"{root}/responses", SERVE_OUT)


def stored(spark: SparkSession, root: str) -> DataFrame:
    return read_outputs(spark, f"{root}/store", STORE_SCHEMA)

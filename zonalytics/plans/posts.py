"""Metric posts (``metric_posts.parquet``) and checks across the three event tables.

A metric post is the JSON event the cache proxy sends to the log writer. Decoding is
shared with the streaming ingest: ``evento``, ``key`` and ``fuente`` are kept as sent,
and ``latencia_ms`` becomes a double when it is a number or numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import from_micros, single_json
from zonalytics.operators import requests as R
from zonalytics.operators.expiry import period_starts
from zonalytics.plans.logs import log_table
from zonalytics.plans.requests import CHECKED_CTE, checked_requests
from zonalytics.session import work_path
from zonalytics.sources.logs import read_log_csv, write_log_csv
from zonalytics.sources.tables import read_table

POST_COLUMNS = ["received_at", "run_id", "body"]


def post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_posts", POST_COLUMNS).select(*POST_COLUMNS)


def is_json_object(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(single_json(body)).startswith("OBJECT<"), F.lit(False))


def decode_posts(posts: DataFrame) -> DataFrame:
    """Log rows from posts whose body is a JSON object (other rows are dropped here;
    see ``split_posts`` for the quarantine)."""
    v = F.try_parse_json(F.col("body"))

    def text(field: str) -> Column:
        return F.try_variant_get(v, f"$.{field}", "string")

    lt = F.schema_of_variant(F.try_variant_get(v, "$.latencia_ms", "variant"))
    numeric = (lt == "BIGINT") | (lt == "DOUBLE") | (lt == "FLOAT") | lt.startswith("DECIMAL(")
    latency = F.when(numeric, F.try_variant_get(v, "$.latencia_ms", "double")).when(
        lt == "STRING", text("latencia_ms").try_cast("double"))
    return posts.where(is_json_object(F.col("body"))).select(
        F.col("received_at").alias("ts"), "run_id", text("evento").alias("outcome"), text("key").alias("key"),
        latency.alias("latency_ms"), text("fuente").alias("source"))


def split_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(log rows, quarantined posts) of a post table; every post lands in exactly one."""
    bad = posts.where(~is_json_object(F.col("body"))).select(*POST_COLUMNS)
    return decode_posts(posts), bad


def dedup_metric_posts(spark: SparkSession, data_dir: str, window_s: int = 5) -> DataFrame:
    """Posts left after dropping re-sends: per (run, exact body), a post is kept when it
    arrives at least ``window_s`` after the last kept one. That is the fixed-lifetime
    period rule with the window as lifetime, so kept posts are the period openers."""
    starts = period_starts(post_table(spark, data_dir), ["run_id", "body"], "received_at", [window_s])
    return starts.where(F.col("_t") == F.col("_p0")).select(
        from_micros(F.col("_t")).alias("received_at"), "run_id", "body")


def append_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posted events to each run's CSV log, and read all logs back.

    The logs start with the rows of the request log. A run without a log gets one. Posts that
    are not a JSON object add nothing. Empty texts are empty fields and come back as NULL.
    """
    path = work_path(spark, "log_csv")
    for events, append in ((log_table(spark, data_dir), False), (decode_posts(post_table(spark, data_dir)), True)):
        texts = {c: F.nullif(F.col(c), F.lit("")) for c in ("outcome", "key", "source")}
        write_log_csv(events.withColumns(texts), path, append=append)
    return read_log_csv(spark, path, line_breaks=True)


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct valid requests, log rows and decodable posts, and how many
    valid requests have no log row. A run with only invalid input still has its row."""
    valid = checked_requests(spark, data_dir).groupBy("run_id").agg(
        F.count_if(F.col("error").isNull()).alias("valid_requests"))
    logs = log_table(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("log_rows"))
    posts = post_table(spark, data_dir).groupBy("run_id").agg(F.count_if(is_json_object(F.col("body"))).alias("posts"))
    j = valid.join(logs, "run_id", "full").join(posts, "run_id", "full")
    v, lr, p = (F.coalesce(c, F.lit(0)).cast("long") for c in (F.col("valid_requests"), F.col("log_rows"),
                                                                F.col("posts")))
    return j.select("run_id", v.alias("valid_requests"), lr.alias("log_rows"), p.alias("posts"),
                    (v - lr).alias("missing_in_log"))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct key counts per run (HyperLogLog++, merged map-side)."""
    logs = log_table(spark, data_dir).groupBy("run_id").agg(
        F.approx_count_distinct("key", DISTINCT_RSD).alias("log_keys"))
    valid_key = F.when(F.col("error").isNull(), F.col("key"))
    reqs = R.with_keys(checked_requests(spark, data_dir)).groupBy("run_id").agg(
        F.approx_count_distinct(valid_key, DISTINCT_RSD).alias("request_keys"))
    j = logs.join(reqs, "run_id", "full")
    return j.select("run_id", F.coalesce("log_keys", F.lit(0)).cast("long").alias("log_keys"),
                    F.coalesce("request_keys", F.lit(0)).cast("long").alias("request_keys"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_OBJECT = "coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'"

LOG_RECONCILIATION_SQL = f"""
WITH {CHECKED_CTE},
v AS (SELECT run_id, count(*) FILTER (WHERE error IS NULL) AS n FROM checked GROUP BY run_id),
l AS (SELECT run_id, count(*) AS n FROM request_log GROUP BY run_id),
p AS (SELECT run_id, count(*) FILTER (WHERE {_OBJECT}) AS n FROM metric_posts GROUP BY run_id),
runs AS (SELECT run_id FROM v UNION SELECT run_id FROM l UNION SELECT run_id FROM p)
SELECT r.run_id, CAST(coalesce(v.n, 0) AS BIGINT) AS valid_requests, CAST(coalesce(l.n, 0) AS BIGINT) AS log_rows,
       CAST(coalesce(p.n, 0) AS BIGINT) AS posts, CAST(coalesce(v.n, 0) - coalesce(l.n, 0) AS BIGINT) AS missing_in_log
FROM runs r LEFT JOIN v USING (run_id) LEFT JOIN l USING (run_id) LEFT JOIN p USING (run_id)
"""

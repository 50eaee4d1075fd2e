"""Metric posts and cross-table checks."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from zonalytics.plans import posts as P
from zonalytics.plans import requests as Q


def test_reconciliation_matches_reference_sql(spark, sf001):
    assert_same_rows(P.log_reconciliation(spark, sf001), sf001, P.LOG_RECONCILIATION_SQL)


def test_reconciliation_on_odd_rows(spark, odd):
    assert_same_rows(P.log_reconciliation(spark, odd), odd, P.LOG_RECONCILIATION_SQL)


def _brute_dedup(rows, window_us):
    by = defaultdict(list)
    for t, run, body in rows:
        by[(run, body)].append(t)
    kept = []
    for (run, body), ts in by.items():
        last = None
        for t in sorted(ts):
            if last is None or t - last >= window_us:
                kept.append((t, run, body))
                last = t
    return sorted(kept)


def test_dedup_posts_matches_loop(spark, sf001):
    got = P.dedup_metric_posts(spark, sf001).select(
        F.unix_micros(F.col("received_at").cast("timestamp")).alias("t"), "run_id", "body").collect()
    _, rows = duckdb_rows(sf001, "SELECT epoch_us(received_at), run_id, body FROM metric_posts")
    assert sorted(tuple(r) for r in got) == _brute_dedup(rows, 5_000_000)


def test_distinct_keys_within_five_percent(spark, sf001):
    got = {r["run_id"]: r for r in P.distinct_keys_approx(spark, sf001).collect()}
    _, logs = duckdb_rows(sf001, "SELECT run_id, count(DISTINCT key) FROM request_log GROUP BY run_id")
    exact_req = {r["run_id"]: r["n"] for r in Q.R.with_keys(Q.valid_requests(spark, sf001)).groupBy("run_id")
                 .agg(F.count_distinct("key").alias("n")).collect()}
    for run, n in logs:
        assert abs(got[run]["log_keys"] - n) <= 0.05 * n
    for run, n in exact_req.items():
        assert abs(got[run]["request_keys"] - n) <= 0.05 * n


def test_decoded_posts_keep_text_as_sent(spark):
    # Post bodies made up for the test.
    rows = [("2026-03-02 09:00:00.000001", "r", '{"evento": "HIT ", "key": "Q1:Z1:conf=0", "latencia_ms": "1.5", '
             '"fuente": "cache"}'),
            ("2026-03-02 09:00:01", "r", '{"evento": null, "latencia_ms": "lento"}'),
            ("2026-03-02 09:00:02", "r", '{"evento": "MISS", "key": "Q1:Z1:co')]
    df = spark.createDataFrame(rows, "received_at string, run_id string, body string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    good, bad = P.split_posts(df)
    g = sorted(good.collect(), key=lambda r: r["ts"])
    assert g[0]["outcome"] == "HIT " and g[0]["latency_ms"] == 1.5 and g[0]["ts"].microsecond == 1
    assert g[1]["outcome"] is None and g[1]["latency_ms"] is None and g[1]["key"] is None
    assert bad.count() == 1

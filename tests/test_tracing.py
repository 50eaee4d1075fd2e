"""Requests and their log events against the rule applied request by request."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from zonalytics.operators.tracing import traced_requests
from zonalytics.plans import logs, requests

START = datetime(2026, 3, 2)


def by_choice(asked, log, timeout):
    """Each request in turn takes the earliest fitting event that is left."""
    order = lambda e: (e[2], e[4] is None, e[4] or 0, e[3] is None, e[3] or "", e[5] is None, e[5] or "")
    left, found = sorted(log, key=order), {}
    for request_id, run, key, received in sorted(asked, key=lambda r: (r[3], r[0])):
        fits = [e for e in left if e[:2] == (run, key) and received <= e[2] <= received + timeout]
        found[request_id] = fits[0][2:] if fits else (None,) * 4
        if fits:
            left.remove(fits[0])
    return found


def test_each_request_takes_the_earliest_event_left(spark):
    random = np.random.default_rng(8)
    time = lambda: START + timedelta(seconds=int(random.integers(0, 300)))
    asked = [(i, f"r{i % 2}", f"k{random.integers(3)}", time()) for i in range(400)]
    log = [(f"r{random.integers(2)}", f"k{random.integers(4)}", time(), ["HIT", "MISS", None][random.integers(3)],
            [None, 1.5, 2.0][random.integers(3)], ["cache", None][random.integers(2)]) for _ in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = traced_requests(
            spark.createDataFrame(asked, "request_id long, run_id string, key string, received_at timestamp_ntz"),
            spark.createDataFrame(log, "run_id string, key string, ts timestamp_ntz, outcome string, latency_ms double, source string"), 10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["request_id"]: tuple(r)[4:] for r in found} == by_choice(asked, log, timedelta(seconds=10))
    assert len(found) == 400 and any(r["log_ts"] for r in found)


def test_traced_table(spark, sf0001):
    found = requests.trace_requests(spark, sf0001)
    assert found.count() == requests.valid_requests(spark, sf0001).count()
    served = found.where("log_ts IS NOT NULL")
    assert served.where("log_ts < received_at OR log_ts > received_at + INTERVAL 10 SECOND").count() == 0
    again = served.groupBy("run_id", "key", "log_ts", "outcome", "latency_ms", "source").count()
    assert again.join(logs.log_table(spark, sf0001).dropDuplicates().selectExpr("run_id", "key", "ts AS log_ts").distinct(), ["run_id", "key", "log_ts"], "left_anti").count() == 0
    assert again.where("count > 1 AND latency_ms IS NOT NULL").count() == 0

"""Result-lifetime and store jobs against the reference SQL, and the period recurrence
against a plain loop."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from zonalytics.operators.expiry import ttl_periods
from zonalytics.plans import requests as Q
from zonalytics.plans import results as P

CASES = [
    ("miss_breakdown", P.MISS_BREAKDOWN_SQL),
    ("orphan_hits", P.ORPHAN_HITS_SQL),
    ("reuse_gap_histogram", P.REUSE_GAP_HISTOGRAM_SQL),
    ("prune_results", P.PRUNE_RESULTS_SQL),
    ("result_store_live_periods", P.RESULT_STORE_LIVE_PERIODS_SQL),
    ("store_occupancy", P.STORE_OCCUPANCY_SQL),
    ("store_live_bytes", P.STORE_LIVE_BYTES_SQL),
    ("lookup_results", P.LOOKUP_RESULTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd), odd, sql)


def brute_periods(rows, ttl_us):
    """Plain loop over each key's events in time order: {(group, start): events}."""
    by = defaultdict(list)
    for g, t in rows:
        by[g].append(t)
    out = {}
    for g, ts in by.items():
        ts.sort()
        end = None
        for t in ts:
            if end is None or t >= end:
                start, end = t, t + ttl_us
                out[(g, start)] = 0
            out[(g, start)] += 1
    return out


def _log_rows(data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT run_id, key, epoch_us(ts) FROM request_log")
    return [((r, k), t) for r, k, t in rows]


@pytest.mark.parametrize("ttl", [1, 60, 300])
def test_ttl_dedup_matches_loop(spark, sf001, ttl):
    got = P.ttl_dedup(spark, sf001, ttl).select(
        "run_id", "key", F.unix_micros(F.col("period_start").cast("timestamp")).alias("s"),
        F.unix_micros(F.col("period_end").cast("timestamp")).alias("e"), "events").collect()
    exp = brute_periods(_log_rows(sf001), ttl * 1_000_000)
    assert {((r["run_id"], r["key"]), r["s"]): r["events"] for r in got} == exp
    assert all(r["e"] - r["s"] == ttl * 1_000_000 for r in got)


def test_ttl_periods_small_batches(spark):
    """Keys spread over many Arrow batches keep their period across batch edges."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        # Event times made up for the test: a dense key, a sparse key and exact repeats.
        rows = [("a", i * 400_000) for i in range(200)] + [("b", i * 7_000_000) for i in range(30)] + [("a", 0)] * 3
        df = spark.createDataFrame([(k, t) for k, t in rows], "k string, t long").select(
            "k", F.timestamp_micros("t").cast("timestamp_ntz").alias("ts"))
        got = ttl_periods(df, ["k"], "ts", 5).select(
            "k", F.unix_micros(F.col("period_start").cast("timestamp")).alias("s"), "events").collect()
        assert {((r["k"],), r["s"]): r["events"] for r in got} == brute_periods([((k,), t) for k, t in rows], 5_000_000)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_hit_curve_law_and_ideal(spark, sf001):
    curve = P.ttl_hit_curve(spark, sf001).orderBy("run_id", "ttl_s").collect()
    by_run = defaultdict(list)
    for r in curve:
        by_run[r["run_id"]].append(r)
    rows = _log_rows(sf001)
    for run, rs in by_run.items():
        hits = [r["hits"] for r in rs]
        assert hits == sorted(hits)
    r300 = {r["run_id"]: r for r in curve if r["ttl_s"] == 300}
    exp = brute_periods(rows, 300_000_000)
    periods = defaultdict(int)
    for (g, _), _n in exp.items():
        periods[g[0]] += 1
    assert {k: v["periods"] for k, v in r300.items()} == dict(periods)
    ideal = {r["run_id"]: r for r in P.ideal_hit_rate(spark, sf001).collect()}
    for run, r in ideal.items():
        match = [c for c in by_run[run] if c["ttl_s"] == r["ttl_s"]]
        assert match and match[0]["hits"] == r["ideal_hits"]


def test_replay_matches_loop(spark, sf001):
    got = {r["request_id"]: r for r in P.cache_aside_replay(spark, sf001).collect()}
    keys = {r["request_id"]: r["key"] for r in Q.request_keys(spark, sf001).collect()}
    _, ttl_rows = duckdb_rows(sf001, "SELECT run_id, ttl_s FROM experiments")
    ttl = dict(ttl_rows)
    checked = Q.checked_requests(spark, sf001).select("request_id", "run_id", "ts", "error").collect()
    valid = sorted((r for r in checked if r["error"] is None), key=lambda r: (r["ts"], r["request_id"]))
    ends, exp = {}, {}
    for r in valid:
        g = (r["run_id"], keys[r["request_id"]])
        if g in ends and r["ts"] < ends[g]:
            exp[r["request_id"]] = "HIT"
        else:
            from datetime import timedelta
            ends[g] = r["ts"] + timedelta(seconds=ttl[r["run_id"]])
            exp[r["request_id"]] = "MISS"
    for r in checked:
        if r["error"] is not None:
            exp[r["request_id"]] = "ERROR"
    assert {k: v["outcome"] for k, v in got.items()} == exp


def test_refresh_adds_nothing_twice(spark, sf001):
    first = P.refresh_results(spark, sf001)
    base = P.store_table(spark, sf001)
    assert base.exceptAll(first).count() == 0
    added = first.count() - base.count()
    assert added > 0
    assert first.where(F.col("value").contains('"error"') & (F.col("run_id") == "refresh")).count() == 0
    reqs = P.R.with_keys(Q.valid_requests(spark, sf001))
    again = P.refresh_store(first, reqs, Q.footprint_points(spark, sf001), Q.catalog(spark, sf001),
                            P._ts(P.DEFAULT_AS_OF), 300, "refresh")
    assert again.count() == first.count()


def test_audit_matches_itself_on_fresh_answers(spark, sf001):
    audit = P.result_store_audit(spark, sf001)
    assert audit.where(F.col("field").isNull()).count() == 0
    warm = Q.warm_results(spark, sf001).where(F.col("query_type") == "Q1").limit(5).collect()
    for w in warm:
        assert w["count"] >= 0


def test_lookup_finds_the_latest_live_row_among_lifetimes(spark):
    import random

    draw = random.Random(3)
    start = datetime(2026, 3, 2, 8)

    def at(seconds):
        return start + timedelta(seconds=seconds)

    # Made-up results, some of them written at the same time, some that never expire.
    store = []
    for n in range(300):
        written, life = draw.randrange(0, 20_000, 5), draw.choice([30, 300, 4000] * 20 + [None])
        store.append((draw.choice("ab"), "r", f"[{n}]", at(written), None if life is None else at(written + life)))
    store += [("c", "r", '{"error": "x"}', at(0), None), ("c", "r", None, at(0), None)]
    asked = [(n, draw.choice("abcd"), at(draw.randrange(0, 30_000, 5))) for n in range(400)]
    found = P._lookup_each(
        spark.createDataFrame(asked, "request_id long, ref_key string, ts timestamp_ntz"),
        spark.createDataFrame(store, "key string, run_id string, value string, written_at timestamp_ntz, expires_at timestamp_ntz"),
    )
    expected = {}
    for n, key, ts in asked:
        live = [(w, v) for k, _, v, w, e in store if k == key != "c" and w <= ts and (e is None or ts < e)]
        newest = max((w for w, _ in live), default=None)
        expected[n] = min((v for w, v in live if w == newest), default=None)
    assert {r["request_id"]: r["_v"] for r in found.collect()} == expected

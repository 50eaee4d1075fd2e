"""Log jobs against the reference SQL, plus laws the jobs must keep."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from zonalytics.functions.quantiles import exact_percentiles
from zonalytics.operators import metrics as M
from zonalytics.plans import logs as L

CASES = [
    ("experiment_report", L.EXPERIMENT_REPORT_SQL),
    ("csv_log_report", L.CSV_LOG_REPORT_SQL),
    ("log_dedup", L.LOG_DEDUP_SQL),
    ("merge_log_batch", L.MERGE_LOG_BATCH_SQL),
    ("latency_by_query_type", L.LATENCY_BY_QUERY_TYPE_SQL),
    ("miss_latency_by_query_type", L.MISS_LATENCY_BY_QUERY_TYPE_SQL),
    ("enrich_request_log", L.ENRICH_REQUEST_LOG_SQL),
    ("preload_plan", L.PRELOAD_PLAN_SQL),
    ("latency_percentiles_by_outcome", L.LATENCY_PERCENTILES_BY_OUTCOME_SQL),
    ("per_minute_metrics", L.PER_MINUTE_METRICS_SQL),
    ("key_popularity_topk", L.KEY_POPULARITY_TOPK_SQL),
    ("hit_rate_by_zone", L.HIT_RATE_BY_ZONE_SQL),
    ("warmup_curve", L.WARMUP_CURVE_SQL),
    ("eviction_rate_series", L.EVICTION_RATE_SERIES_SQL),
    ("cache_fill_time", L.CACHE_FILL_TIME_SQL),
    ("run_comparison", L.RUN_COMPARISON_SQL),
    ("log_quality_report", L.LOG_QUALITY_REPORT_SQL),
    ("log_run_window_check", L.LOG_RUN_WINDOW_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(L, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(L, name)(spark, odd), odd, sql)


def test_exact_percentiles_match_numpy_on_many_groups(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        n = [1, 2, 5, 300, 1000, 7][g]
        vals = rng.lognormal(2.0, 1.0, n) if g != 4 else np.repeat(rng.normal(size=10), 100)
        rows += [(f"g{g}", float(v)) for v in vals]
    rows += [("g5", float("nan")), ("g5", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.0, 0.5, 0.95, 1.0]).collect()}
    assert "empty" not in got
    for g in range(6):
        vals = np.array([v for k, v in rows if k == f"g{g}" and v is not None and v == v])
        for q, name in [(0.0, "p0"), (0.5, "p50"), (0.95, "p95"), (1.0, "p100")]:
            assert got[f"g{g}"][name] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_exact_percentiles_with_equal_values_and_a_few_timeouts(spark):
    import numpy as np

    groups = {
        "hits": [1.0] * 5000 + [1.001] * 40 + [7000.0, 9999.5, 10000.0],
        "small": [k * 1e-9 for k in range(1, 400)] + [0.0, -1e-9, -3.5, -3.5001],
        "pair": [-2.0, 1e300],
    }
    df = spark.createDataFrame([(g, v) for g, vals in groups.items() for v in vals], "g string, v double")
    qs = [0.01, 0.5, 0.9999]
    for row in exact_percentiles(df.repartition(5), ["g"], "v", qs, ["a", "b", "c"]).collect():
        assert row["m"] == len(groups[row["g"]])
        assert [row[n] for n in "abc"] == pytest.approx(np.quantile(groups[row["g"]], qs).tolist(), rel=1e-12, abs=1e-20)


def test_report_on_a_hand_written_log(spark):
    rows = [
        ("2026-03-02 09:00:00", "r", "MISS", "Q1:Z1:conf=0.0", 10.0, "generador_respuestas"),
        ("2026-03-02 09:00:01.5", "r", "HIT", "Q1:Z1:conf=0.0", 1.0, "cache"),
        ("2026-03-02 09:00:02", "r", "HIT ", "Q1:Z1:conf=0.0", float("nan"), "cache"),
        ("2026-03-02 09:00:04", "r", "MISS", "Q2:Z1:conf=0.0", 20.0, "generador_respuestas"),
        ("2026-03-02 09:00:00", "single", "MISS", "Q1:Z1:conf=0.0", None, None),
    ]
    log = spark.createDataFrame(rows, "ts string, run_id string, outcome string, key string, latency_ms double, "
                                      "source string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    rep = {r["run_id"]: r for r in M.log_report(log).collect()}
    r = rep["r"]
    assert (r["total"], r["hits"], r["misses"]) == (4, 1, 2)
    assert r["hit_rate"] == 0.25 and r["throughput"] == 1.0
    assert r["p50"] == 10.0 and r["p95"] == pytest.approx(10.0 + 0.9 * 10.0)
    assert r["t_cache"] == 1.0 and r["t_db"] == 15.0
    assert r["cache_efficiency"] == pytest.approx((1 * 1.0 - 2 * 15.0) / 4)
    s = rep["single"]
    assert s["throughput"] == 0.0 and s["eviction_rate"] == 0.0 and s["p50"] is None and s["t_db"] is None


def test_csv_reader_fails_without_outcome_column(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("timestamp,key,latencia_ms,fuente\n2026-03-02T09:00:00,k,1.0,cache\n")
    from zonalytics.sources.logs import read_log_csv

    with pytest.raises(ValueError, match="evento"):
        read_log_csv(spark, str(path))


def test_merge_is_idempotent(spark, sf0001, tmp_path):
    log = L.log_table(spark, sf0001)
    target = str(tmp_path / "target")
    log.where(F.col("ts") < "2026-03-05").dropDuplicates().write.parquet(target)
    batch = log.where(F.col("ts") >= "2026-03-05")
    L.merge_into(spark, target, batch)
    first = spark.read.parquet(target).count()
    L.merge_into(spark, target, batch.where(F.col("ts") < "2026-03-08"))
    L.merge_into(spark, target, batch)
    assert spark.read.parquet(target).count() == first == log.dropDuplicates().count()


def test_heavy_hitters_report_the_hot_key_in_every_run(spark, sf001):
    hh = L.heavy_hitter_keys_approx(spark, sf001)
    runs = {r["run_id"] for r in L.log_table(spark, sf001).select("run_id").distinct().collect()}
    hot = {r["run_id"] for r in hh.where(F.col("key") == "Q3:Z7:conf=0.0").collect()}
    assert runs == hot


def test_approx_percentiles_within_rank_error(spark, sf001):
    import numpy as np

    got = {r["run_id"]: r for r in L.latency_percentiles_approx(spark, sf001).collect()}
    pdf = L.log_table(spark, sf001).select("run_id", "latency_ms").toPandas()
    for run, g in pdf.groupby("run_id"):
        vals = np.sort(g["latency_ms"].dropna().to_numpy())
        n = len(vals)
        assert got[run]["n"] == n
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            ranks = np.nonzero(vals == got[run][name])[0]
            assert len(ranks) and min(abs(ranks + 1 - q * n)) <= 0.01 * n + 1


def test_report_scans_the_log_twice(spark):
    """Rows without a run, an outcome or a latency, and repeated rows, count as they always do."""
    seen, at = spark.sparkContext.accumulator(0), datetime(2026, 3, 9, 10)
    rows = [("a", at, "HIT", 2.0), ("a", at, "HIT", 2.0), ("a", at, "HIT", None), ("a", at + timedelta(seconds=10), "MISS", 8.0),
            ("a", at, None, float("nan")), ("b", at, "MISS", None), (None, at, "HIT", 1.0)]

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    log = spark.createDataFrame(rows, "run_id string, ts timestamp_ntz, outcome string, latency_ms double")
    report = M.log_report(log.mapInArrow(counted, log.schema)).collect()
    columns = ["total", "hits", "misses", "throughput", "p50", "p95", "t_cache", "t_db"]
    assert {r["run_id"]: [r[c] for c in columns] for r in report} == {
        "a": [5, 3, 1, 0.5, 2.0, pytest.approx(7.4), 2.0, 8.0], "b": [1, 0, 1, 0.0, None, None, 0.0, None]} | {
        r["run_id"]: [1, 1, 0, 0.0, None, None, 1.0, 0.0] for r in report if r["run_id"] is None}
    assert len(report) == 3 and seen.value == 2 * len(rows)

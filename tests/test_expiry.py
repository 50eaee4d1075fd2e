"""Fixed-lifetime periods against a plain loop over each key's events."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from zonalytics.operators import expiry


def by_loop(times: list[int], life: int) -> dict[int, int]:
    """Start of the period of each event time."""
    found, start = {}, None
    for t in sorted(set(times)):
        if start is None or t >= start + life:
            start = t
        found[t] = start
    return found


@pytest.fixture(scope="module")
def events():
    """A key with a third of all events, keys with gaps and dense stretches, and a null key."""
    random = np.random.default_rng(3)
    hot = random.integers(0, 40_000, 3000)
    sparse = np.concatenate([random.integers(k * 10_000, k * 10_000 + 900, 300) for k in range(8)])
    rest = [(f"k{k}", int(t)) for k in range(20) for t in random.integers(0, 60_000, 150)]
    return [("hot", int(t)) for t in hot] + [("sparse", int(t)) for t in sparse] + rest + [(None, int(t)) for t in sparse[:200]]


@pytest.mark.parametrize("large", [None, 100, 2000, 10**6])
def test_period_starts_equal_the_loop(spark, events, large):
    lives = [0.05, 0.7, 3]
    df = spark.createDataFrame(events, "key string, ms long").selectExpr("key", "timestamp_millis(ms)::timestamp_ntz AS ts")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # cells and tables span batches
    try:
        found = expiry.period_starts(df, ["key"], "ts", lives, large=large).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    times, count = {}, {}
    for key, t in events:
        times.setdefault(key, []).append(t)
        count[key, t * 1000] = count.get((key, t * 1000), 0) + 1
    assert {(k, t): n for k, t, n in zip(found["key"], found["_t"], found["_n"])} == count
    for j, life in enumerate(lives):
        expected = {(k, t * 1000): s * 1000 for k, own in times.items() for t, s in by_loop(own, round(life * 1000)).items()}
        assert {(k, t): p for k, t, p in zip(found["key"], found["_t"], found[f"_p{j}"])} == expected


def test_no_task_scans_a_whole_large_key(spark, events):
    """Rows of the hot key lie in as many groups of tasks as it has cells."""
    df = spark.createDataFrame(events, "key string, ms long").selectExpr("key", "timestamp_millis(ms)::timestamp_ntz AS ts")
    rows = expiry.period_starts(df, ["key"], "ts", [0.5], large=1000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = rows.where("key = 'hot'").selectExpr("spark_partition_id() AS p").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 4


@pytest.mark.parametrize("rows_held", [3, 10**6])
def test_successor_tables_carry_any_open_period_on(rows_held):
    random = np.random.default_rng(4)
    for _ in range(40):
        times = np.unique(random.integers(0, 3000, 400))
        life = int(random.integers(5, 900))
        batches = [pd.DataFrame({"k": "a", "_cell": part // 1000, "_t": part, "_ttl0": life})
                   for part in np.array_split(times, 7)]
        tables = pd.concat(expiry._tables(["k"], 1, rows_held)(iter(batches)), ignore_index=True)
        entries = pd.concat(expiry._follow(["k"], 1)(tables[n:n + 5] for n in range(0, len(tables), 5)))
        starts = by_loop(times.tolist(), life)
        assert entries["_cell"].tolist() == sorted({t // 1000 for t in times.tolist()})
        for cell, until in zip(entries["_cell"], entries["_ttl0"]):
            before = [t for t in times.tolist() if t // 1000 < cell]
            assert until == (starts[before[-1]] + life if before else expiry.NEVER)

"""Proposed zones, frequent keys and memory peaks against plain versions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from zonalytics.operators import areas, spatial
from zonalytics.operators import metrics as M
from zonalytics.plans import logs, results, zonal


def areas_by_hand(points, boxes, t):
    counts = Counter()
    for lat, lon, confidence in points:
        if lat is None or lon is None or confidence is None or math.isnan(confidence) or confidence < t:
            continue
        if not (-90 <= lat <= 90 and -180 <= lon <= 180) or any(a <= lat <= b and c <= lon <= d for a, b, c, d in boxes):
            continue
        i, j = (next(k for k in range(math.floor(x * 100) - 1, math.floor(x * 100) + 2) if k / 100 <= x < (k + 1) / 100) for x in (lat, lon))
        counts[i, j] += 1
    dense = {c for c, n in counts.items() if n * len(counts) >= 2 * counts.total()}
    found = []
    while dense:
        area, open_cells = set(), [dense.pop()]
        while open_cells:
            i, j = open_cells.pop()
            area.add((i, j))
            near = {(i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)} & dense
            dense -= near
            open_cells += near
        rows, columns = zip(*area)
        edges = min(rows) / 100, (max(rows) + 1) / 100, min(columns) / 100, (max(columns) + 1) / 100
        found.append((*edges, len(area), sum(counts[c] for c in area)))
    return sorted(found)


@pytest.mark.parametrize("literal", [True, False])
def test_proposed_zones_match_a_flood_fill(spark, sf001, monkeypatch, literal):
    if not literal:
        monkeypatch.setattr(spatial, "LITERAL_ZONE_LIMIT", 2)
    boxes = [tuple(r) for r in zonal.catalog(spark, sf001).select("lat_min", "lat_max", "lon_min", "lon_max").collect()]
    points = [tuple(r) for r in zonal.footprint_points(spark, sf001).select("latitude", "longitude", "confidence").collect()]
    for t in (0.0, 0.7):
        found = sorted(map(tuple, zonal.propose_zones(spark, sf001, t).collect()))
        assert found == areas_by_hand(points, boxes, t) and found


def test_long_winding_areas_and_corners(spark):
    """A snake of cells is one area; cells that touch at a corner aren't linked."""
    snake = [(0, j) for j in range(40)] + [(1, 39)] + [(2, j) for j in range(40)] + [(3, 0)] + [(4, j) for j in range(40)]
    corner = [(-5, -5), (-6, -6)]
    found = areas.joined_cells(spark.createDataFrame(snake + corner, "i long, j long")).collect()
    assert sorted(Counter(r["area"] for r in found).values()) == [1, 1, len(snake)]
    assert areas.joined_cells(spark.createDataFrame([], "i long, j long")).count() == 0


def test_frequent_keys_of_a_log_with_very_many_keys(spark):
    """Each run has some 200,000 keys of one row and a few frequent ones, near the limit on both sides."""
    shares = {"a": 0.3, "b": 0.0105, "c": 0.0101, "d": 0.0085}
    bounds = np.cumsum(list(shares.values())) * 300_000
    name = F.concat(F.lit("rare"), F.col("id"))
    for key, bound in reversed(list(zip(shares, bounds.tolist()))):
        name = F.when(F.col("id") < bound, key).otherwise(name)
    log = spark.range(300_000).select(name.alias("key"), F.explode(F.array(F.lit("r1"), F.lit("r2"))).alias("run_id")).repartition(16, F.rand(3))
    found = M.frequent_keys(log, "run_id", "key", 0.01, 0.001).collect()
    true = {r["key"]: r["count"] for r in log.where("run_id = 'r1'").groupBy("key").count().where("count > 1").collect()}
    assert sorted((r["run_id"], r["key"]) for r in found) == [(run, key) for run in ("r1", "r2") for key in "abc"]
    assert all(abs(r["events"] - true[r["key"]]) <= 300 for r in found)
    with pytest.raises(ValueError):
        M.frequent_keys(log, "run_id", "key", 0.01, 0.02)


def test_heavy_hitters_of_the_log(spark, sf001):
    counts = logs.log_table(spark, sf001).groupBy("run_id", "key").count().toPandas()
    rows = counts.groupby("run_id")["count"].sum()
    true = {(run, key): n for run, key, n in counts.itertuples(index=False)}
    found = {(r["run_id"], r["key"]): r["events_est"] for r in logs.heavy_hitter_keys_approx(spark, sf001).collect()}
    assert {k for k, n in true.items() if n >= 0.01 * rows[k[0]]} <= found.keys()
    assert all(true[k] >= 0.009 * rows[k[0]] and abs(n - true[k]) <= 0.001 * rows[k[0]] for k, n in found.items())


def test_memory_needed(spark, sf0001):
    assert_same_rows(results.memory_needed(spark, sf0001), sf0001, results.MEMORY_NEEDED_SQL)


def test_memory_peaks_read_the_periods_once(spark):
    """Periods cost a scan of the whole log. One without an end adds nothing, one without a run is left out."""
    seen, second = spark.sparkContext.accumulator(0), 1_000_000
    rows = [("a", 0, 90 * second, 100), ("a", 70 * second, 130 * second, 300), ("a", 90 * second, 150 * second, 50),
            ("b", 5 * second, None, 100), (None, 0, second, 100)]

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    periods = spark.createDataFrame(rows, "run_id string, start_us long, end_us long, bytes long")
    caps = spark.createDataFrame([("a", 350), ("b", 350), ("c", 350)], "run_id string, cap_bytes long")
    found = results.peak_memory(periods.mapInArrow(counted, periods.schema), caps).collect()
    at = lambda s: datetime(1970, 1, 1) + timedelta(seconds=s)
    assert sorted(tuple(r) for r in found) == [("a", 350, 400, at(70), 2, at(70)), ("b", 350, 0, at(5), 0, None)]
    assert seen.value == len(rows)

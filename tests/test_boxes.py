"""Statistics of many boxes against a plain loop, with cells and groups made small."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from zonalytics.operators import boxes as B
from zonalytics.operators.zonal import zone_area_stats
from zonalytics.plans import zonal


def plain(points: pd.DataFrame, box: tuple) -> tuple:
    south, north, west, east = box
    inside = points[points.latitude.between(south, north) & points.longitude.between(west, east)]
    area = inside.area_in_meters
    mean = 0.0 if not len(inside) else None if area.isna().all() else area.mean()
    return len(inside), mean, area.sum()


@pytest.mark.parametrize("cell, group", [(50_000, 100_000), (40, 25)])
def test_boxes_equal_a_plain_loop(spark, monkeypatch, cell, group):
    monkeypatch.setattr(B, "CELL_POINTS", cell)
    monkeypatch.setattr(B, "GROUP_ROWS", group)
    draw = np.random.default_rng(4)
    # A third of the footprints share one place, and many lie on the bounds of boxes.
    lat, lon = np.round(draw.normal(0, 2, 1500), 1), np.round(draw.normal(0, 2, 1500), 1)
    lat[:500], lon[:500] = 0.5, -0.5
    points = pd.DataFrame({"latitude": lat, "longitude": lon, "area_in_meters": np.round(draw.uniform(5, 900, 1500), 4),
                           "confidence": draw.uniform(0, 1, 1500)})
    points.loc[::7, "area_in_meters"] = None
    points.loc[::11, "confidence"] = None
    low = np.round(draw.normal(-1, 2, (300, 2)), 1)
    high = low + np.round(draw.exponential(2, (300, 2)), 1)
    asked = [(float(a), float(b), float(c), float(d)) for (a, c), (b, d) in zip(low, high)]
    asked += [(-90.0, 90.0, -180.0, 180.0), (0.5, 0.5, -0.5, -0.5), (1.0, 0.0, 0.0, 1.0), asked[0]]
    rows = [(*box, f"n{n % 303}") for n, box in enumerate(asked)] + [(None, 1.0, 0.0, 1.0, None)]
    table = spark.createDataFrame(rows, "lat_min double, lat_max double, lon_min double, lon_max double, count string")
    got = B.box_area_stats(spark.createDataFrame(points), table.withColumnRenamed("count", "rows"), 0.3).collect()
    assert len(got) == len(set(rows))
    passing = points[points.confidence >= 0.3]
    for row in got:
        box = tuple(row[c] for c in B.BOX)
        count, mean, total = plain(passing, box) if None not in box else (0, 0.0, 0.0)
        assert row["count"] == count and row["total_area"] == pytest.approx(total)
        assert row["avg_area"] == (mean if mean is None else pytest.approx(mean))


def test_zones_as_boxes_equal_the_zonal_answer(spark, sf0001):
    points, zones = zonal.footprint_points(spark, sf0001), zonal.catalog(spark, sf0001)
    got = B.box_area_stats(points, zones.select("zone_id", *B.BOX), 0.7)
    expected = zone_area_stats(points, zones, 0.7)
    assert sorted(got.select("zone_id", "count", "avg_area", "total_area").collect()) == sorted(map(tuple, expected.collect()))


def test_no_footprints_or_boxes(spark, sf0001):
    points, zones = zonal.footprint_points(spark, sf0001), zonal.catalog(spark, sf0001).select("zone_id", *B.BOX)
    assert {r["count"] for r in B.box_area_stats(points.limit(0), zones).collect()} == {0}
    assert B.box_area_stats(points, zones.limit(0)).count() == 0


def test_surroundings(spark, sf0001):
    got = zonal.building_surroundings(spark, sf0001, distances=(0.01, 0.002, 0.01)).toPandas()
    points = zonal.footprint_points(spark, sf0001).toPandas()
    points = points[points.latitude.between(-90, 90) & points.longitude.between(-180, 180)]
    assert len(got) == 2 * len(points[["latitude", "longitude"]].drop_duplicates())
    points = points[points.confidence >= 0]
    for lat, lon, r, count, _, total in got.sample(60, random_state=1).itertuples(index=False):
        expected = plain(points, (lat - r, lat + r, lon - r, lon + r))
        assert (count, total) == (expected[0], pytest.approx(expected[2]))

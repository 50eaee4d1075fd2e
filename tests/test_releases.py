"""Answers updated from a release's changes equal a full recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonalytics.operators.zonal import zone_report
from zonalytics.plans import releases
from zonalytics.plans.zonal import catalog, footprint_points

THRESHOLDS = (0.0, 0.35, 0.7, 0.9)


def rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select("zone_id", "confidence_min", *columns).collect())


def test_updated_answers_equal_a_full_recomputation(spark, sf0001, tmp_path):
    points, zones = footprint_points(spark, sf0001), catalog(spark, sf0001)
    part = F.pmod(F.hash("latitude", "longitude"), F.lit(10))
    answers = ("count", "avg_area", "total_area", "density", "distribution")
    root = str(tmp_path / "releases")
    releases.first_release(points.where(part < 6), zones, root)
    steps = [(points.where(part.isin(6, 7)), points.where(part == 0)), (points.where(part.isin(8, 0)), points.where(part.isin(3, 6)))]
    current = [points.where(part.between(1, 7)), points.where(part.isin(0, 1, 2, 4, 5, 7, 8))]
    for number, ((added, removed), now) in enumerate(zip(steps, current), 1):
        for _ in range(2):  # applied again, a release changes nothing
            releases.apply_release(added, removed, zones, root, number)
            found = releases.release_answers(spark, zones, root, THRESHOLDS)
            assert rows(found, *answers) == rows(zone_report(now, zones, THRESHOLDS), *answers)
        for name, changed in (("added", added), ("removed", removed)):
            assert rows(found, name) == rows(zone_report(changed, zones, THRESHOLDS), "count")


def test_releases_need_their_predecessor(spark, sf0001, tmp_path):
    points, zones = footprint_points(spark, sf0001), catalog(spark, sf0001)
    with pytest.raises(ValueError, match="no release before 1"):
        releases.apply_release(points, points.limit(0), zones, str(tmp_path / "none"), 1)
    releases.first_release(points.limit(0), zones, str(tmp_path / "some"))
    with pytest.raises(ValueError, match="removes footprints"):
        releases.apply_release(points.limit(0), points, zones, str(tmp_path / "some"), 1)

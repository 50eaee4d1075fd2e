"""Zonal queries against the reference SQL, plus the laws the queries must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from zonalytics.operators import zonal
from zonalytics.plans import zonal as Z
from zonalytics.sources.zones import zone_catalog

CASES = [
    ("zone_count", Z.ZONE_COUNT_SQL),
    ("zone_area_stats", Z.ZONE_AREA_STATS_SQL),
    ("zone_density", Z.ZONE_DENSITY_SQL),
    ("zone_density_ranking", Z.ZONE_DENSITY_RANKING_SQL),
    ("all_pairs_density", Z.ALL_PAIRS_DENSITY_SQL),
    ("confidence_histogram", Z.CONFIDENCE_HISTOGRAM_SQL),
    ("density_threshold_curve", Z.DENSITY_THRESHOLD_CURVE_SQL),
    ("zone_density_by_band", Z.ZONE_DENSITY_BY_BAND_SQL),
    ("import_footprint_csv", Z.IMPORT_FOOTPRINT_CSV_SQL),
    ("zone_coverage", Z.ZONE_COVERAGE_SQL),
    ("filter_bbox", Z.FILTER_BBOX_SQL),
    ("assign_zones", Z.ASSIGN_ZONES_SQL),
    ("load_footprints", Z.LOAD_FOOTPRINTS_SQL),
    ("build_zone_catalog", Z.BUILD_ZONE_CATALOG_SQL),
    ("footprint_quality_profile", Z.FOOTPRINT_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(Z, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(Z, name)(spark, odd), odd, sql)


def _points(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double, area_in_meters double, confidence double")


def _zones(spark, rows):
    return zone_catalog(spark.createDataFrame(
        rows, "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double"))


def test_numpy_edges_put_point_six_in_bucket_two(spark):
    z = _zones(spark, [("A", "a", 0.0, 1.0, 0.0, 1.0, 2.0)])
    p = _points(spark, [(0.5, 0.5, 1.0, 0.6), (0.5, 0.5, 1.0, 1.0), (0.5, 0.5, 1.0, 0.0), (0.5, 0.5, 1.0, 1.5),
                        (0.5, 0.5, 1.0, float("nan")), (0.5, 0.5, 1.0, None)])
    got = {r["bucket"]: r["count"] for r in zonal.confidence_histogram(p, z, 0.0, 5).collect()}
    assert got == {0: 1, 1: 0, 2: 1, 3: 0, 4: 1}
    # numpy.histogram(values, bins=5, range=(0, 1)) gives the same counts
    import numpy as np
    assert list(np.histogram([0.6, 1.0, 0.0], bins=5, range=(0, 1))[0]) == [got[i] for i in range(5)]


def test_edges_overlap_repeats_and_empty_zone(spark):
    z = _zones(spark, [("A", "a", 0.0, 1.0, 0.0, 1.0, None), ("B", "b", 1.0, 2.0, 1.0, 2.0, 4.0),
                       ("C", "c", 5.0, 6.0, 5.0, 6.0, 1.0)])
    p = _points(spark, [(1.0, 1.0, 10.0, 0.5), (1.0, 1.0, 10.0, 0.5), (0.5, 0.5, None, 0.9), (None, 0.5, 1.0, 0.9)])
    counts = {r["zone_id"]: r["count"] for r in zonal.zone_count(p, z, 0.0).collect()}
    assert counts == {"A": 3, "B": 2, "C": 0}
    stats = {r["zone_id"]: r for r in zonal.zone_area_stats(p, z, 0.6).collect()}
    assert stats["A"]["n"] == 1 and stats["A"]["avg_area"] is None and stats["A"]["total_area"] == 0.0
    assert stats["C"]["n"] == 0 and stats["C"]["avg_area"] == 0.0
    dens = {r["zone_id"]: r["density"] for r in zonal.zone_density(p, z, 0.0).collect()}
    assert dens == {"A": 3.0, "B": 0.5, "C": 0.0}


def test_tie_goes_to_second_zone(spark):
    z = _zones(spark, [("A", "a", 0.0, 1.0, 0.0, 1.0, 1.0), ("B", "b", 5.0, 6.0, 5.0, 6.0, 1.0)])
    p = _points(spark, [(9.0, 9.0, 1.0, 0.5)])
    pairs = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", "A"), ("A", "X")], "zone_id_a string, zone_id_b string")
    got = {(r["zone_id_a"], r["zone_id_b"]): r["winner"] for r in zonal.compare_density(p, z, pairs).collect()}
    assert got == {("A", "B"): "B", ("B", "A"): "A", ("A", "A"): "A"}


def test_counts_never_rise_with_threshold(spark, sf001):
    curve = Z.density_threshold_curve(spark, sf001)
    from pyspark.sql.window import Window
    w = Window.partitionBy("zone_id").orderBy("confidence_min")
    rises = curve.select((F.col("count") > F.lag("count").over(w)).alias("up")).where("up").count()
    assert rises == 0


def test_zone_report_agrees_with_single_queries(spark, sf001):
    report = {(r["zone_id"], r["confidence_min"]): r for r in Z.zone_report(spark, sf001, [0.0, 0.5]).collect()}
    for t in (0.0, 0.5):
        for r in Z.zone_area_stats(spark, sf001, t).collect():
            rep = report[(r["zone_id"], t)]
            assert rep["n"] == r["n"] == rep["count"]
            assert rep["total_area"] == pytest.approx(r["total_area"])
        for r in Z.confidence_histogram(spark, sf001, t, 5).collect():
            assert report[(r["zone_id"], t)]["distribution"][r["bucket"]]["count"] == r["count"]


def test_histogram_edges_against_numpy(spark, sf001):
    import numpy as np
    edges = [0.0, 0.25, 0.5, 0.6, 0.75, 0.9, 1.0, 2.0]
    got = Z.confidence_histogram_edges(spark, sf001, 0.3, edges)
    pairs = Z.assign_zones(spark, sf001).where("confidence >= 0.3")
    by_zone = {}
    for r in pairs.collect():
        by_zone.setdefault(r["zone_id"], []).append(r["confidence"])
    for r in got.collect():
        expected = np.histogram(by_zone.get(r["zone_id"], []), bins=edges)[0][r["bucket"]]
        assert r["count"] == expected

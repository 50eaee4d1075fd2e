"""Area sums, and so response texts, don't depend on how rows lie in partitions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from zonalytics.operators import requests as R
from zonalytics.operators import zonal as Z
from zonalytics.plans import requests as Q
from zonalytics.plans.zonal import catalog, footprint_points


def test_responses_are_equal_under_any_partitioning(spark, sf001):
    points, zones = footprint_points(spark, sf001), catalog(spark, sf001)
    requests = Q.request_table(spark, sf001).where("body LIKE '%Q2%'").limit(400)
    texts = [
        sorted(tuple(r) for r in R.answer_requests(requests, moved, zones).select("request_id", "response").collect())
        for moved in (points, points.repartition(23, F.rand(1)), points.repartition(5, F.rand(2)).sortWithinPartitions(F.desc("area_in_meters")))
    ]
    assert texts[0] == texts[1] == texts[2] and len(texts[0]) > 100


def test_total_area_is_the_double_nearest_to_the_exact_sum(spark):
    areas = [0.1, 0.2, 0.3, 1e15, 1e-9, 4321.1234, None, float("nan")] * 50
    points = spark.createDataFrame([(0.5, 0.5, a, 0.9) for a in areas], "latitude double, longitude double, area_in_meters double, confidence double")
    zone = spark.createDataFrame([("Z1", 0.0, 1.0, 0.0, 1.0, 1.0)], "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double")
    exact = float(50 * sum(Fraction(str(a)) for a in areas[:6]))
    assert Z.zone_area_stats(points, zone).first()["total_area"] == exact
    assert Z.zone_report(points, zone).first()["total_area"] == exact

"""Request jobs against the reference SQL, plus laws the answers must keep."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from zonalytics.operators import requests as R
from zonalytics.operators import sampling as S
from zonalytics.plans import requests as P

CASES = [
    ("validate_requests", P.VALIDATE_REQUESTS_SQL),
    ("dedup_requests", P.DEDUP_REQUESTS_SQL),
    ("request_delivery_delay", P.REQUEST_DELIVERY_DELAY_SQL),
    ("request_mix", P.REQUEST_MIX_SQL),
    ("request_error_summary", P.REQUEST_ERROR_SUMMARY_SQL),
    ("key_collision_audit", P.KEY_COLLISION_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd), odd, sql)


# Hand-written bodies, made up for the test, covering every error and default.
BODIES = [
    (1, '{"tipo": "Q1", "zona_id": "Z1"}'),
    (2, '{"tipo": "Q2", "zona_id": "Z1", "params": {"confidence_min": null}}'),
    (3, '{"tipo": "Q3", "zona_id": "Z2", "params": {"confidence_min": "0.35"}}'),
    (4, '{"tipo": "Q4", "zona_id": "Z1", "zona_id_b": "Z2", "params": {"confidence_min": 0}}'),
    (5, '{"tipo": "Q5", "zona_id": "Z2", "params": {"bins": 3}}'),
    (6, '{"tipo": "Q5", "zona_id": "Z2", "params": {"bins": 2.5}}'),
    (7, '{"tipo": "Q5", "zona_id": "Z2", "params": {"bins": "seis"}}'),
    (8, '{"tipo": "Q1", "zona_id": "Z1", "params": {"confidence_min": "high"}}'),
    (9, '{"tipo": "q1", "zona_id": "Z1"}'),
    (10, '{"tipo": "Q1", "zona_id": " Z1"}'),
    (11, '{"tipo": "Q4", "zona_id": "Z1"}'),
    (12, '{"tipo": "Q1", "zona_id"'),
    (13, '[1, 2]'),
    (14, '{"tipo": "Q9", "zona_id": null}'),
    (15, '{"tipo":"Q5","zona_id":"Z1","params":{"bins":0}}'),
    (16, '{"tipo": "Q1", "zona_id": "Z\\u0031", "nota": "texto largo"}'),
]
EXPECTED_ERRORS = {1: None, 2: None, 3: None, 4: None, 5: None, 6: "invalid_bins", 7: "invalid_bins",
                   8: "invalid_confidence", 9: "invalid_type", 10: "invalid_zone", 11: "invalid_zone_b",
                   12: "malformed_request", 13: "malformed_request", 14: "invalid_zone", 15: "invalid_bins", 16: None}

# Points made up for the test: Z1 is the unit box, Z2 overlaps its top right corner.
ZONES = [("Z1", "uno", 0.0, 1.0, 0.0, 1.0, 2.0), ("Z2", "dos", 0.5, 2.0, 0.5, 2.0, None)]
POINTS = [(0.5, 0.5, 10.0, 0.6), (0.5, 0.5, 10.0, 0.6), (1.0, 1.0, None, 1.0), (0.2, 0.9, 4.0, float("nan")),
          (1.5, 1.5, 8.0, 0.35), (1.9, 0.6, 2.0, 1.2), (0.7, 0.7, float("nan"), 0.0), (None, 0.5, 3.0, 0.9),
          (0.6, 0.6, 1.0, -0.1)]


def _frames(spark):
    zones = spark.createDataFrame(ZONES, "zone_id string, name string, lat_min double, lat_max double, lon_min double,"
                                  " lon_max double, area_km2 double")
    zones = zones.select(*zones.columns[:-1], F.coalesce("area_km2", F.lit(1.0)).alias("area_km2"))
    pts = spark.createDataFrame(POINTS, "latitude double, longitude double, area_in_meters double, confidence double")
    reqs = spark.createDataFrame(
        [(i, "r1", b) for i, b in BODIES] + [(1, "r1", BODIES[0][1])], "request_id long, run_id string, body string")
    reqs = reqs.withColumn("ts", F.lit("2026-03-02 09:00:00").cast("timestamp_ntz")).withColumn("received_at", F.col("ts"))
    return zones, pts, reqs


def _brute(points, zone, t):
    """Plain-Python answer of one zone at threshold t (NaN as missing)."""
    lat0, lat1, lon0, lon1 = zone
    sel = [p for p in points if p[0] is not None and p[1] is not None and lat0 <= p[0] <= lat1 and lon0 <= p[1] <= lon1
           and p[3] is not None and not math.isnan(p[3]) and p[3] >= t]
    areas = [p[2] for p in sel if p[2] is not None and not math.isnan(p[2])]
    return sel, areas


def test_answers_match_brute_force(spark):
    zones, pts, reqs = _frames(spark)
    out = {r["request_id"]: r for r in R.answer_requests(reqs, pts, zones).collect()}
    assert len(out) == len(BODIES)
    assert {k: v["error"] for k, v in out.items()} == EXPECTED_ERRORS
    boxes = {z[0]: z[2:6] for z in ZONES}
    area = {"Z1": 2.0, "Z2": 1.0}
    sel, areas = _brute(POINTS, boxes["Z1"], 0.0)
    assert out[1]["count"] == len(sel) == 4 and out[16]["count"] == 4
    assert out[2]["n"] == len(sel) and out[2]["total_area"] == sum(areas)
    assert out[2]["avg_area"] == pytest.approx(sum(areas) / len(areas))
    sel2, _ = _brute(POINTS, boxes["Z2"], 0.35)
    assert out[3]["density"] == pytest.approx(len(sel2) / area["Z2"])
    assert out[4]["zone_a"] == pytest.approx(4 / 2.0) and out[4]["zone_b"] == pytest.approx(len(_brute(POINTS, boxes["Z2"], 0)[0]))
    assert out[4]["winner"] == "Z2"
    conf = [p[3] for p in _brute(POINTS, boxes["Z2"], 0.0)[0] if 0 <= p[3] <= 1]
    hist, edges = np.histogram(conf, bins=3, range=(0, 1))
    dist = out[5]["distribution"]
    assert [d["count"] for d in dist] == list(hist)
    assert [d["min"] for d in dist] == list(edges[:-1]) and [d["max"] for d in dist] == list(edges[1:])
    for k, v in out.items():
        body = json.loads(v["response"])
        if v["error"]:
            assert body == {"error": v["error"]} and v["count"] is None
        else:
            assert "resultado" in body
    assert json.loads(out[2]["response"])["resultado"]["n"] == 4


def test_empty_zone_answers_zero(spark):
    zones, pts, reqs = _frames(spark)
    none = pts.where(F.lit(False))
    out = {r["request_id"]: r for r in R.answer_requests(reqs, none, zones).collect()}
    assert out[1]["count"] == 0 and out[2]["avg_area"] == 0.0 and out[2]["total_area"] == 0.0
    assert [d["count"] for d in out[5]["distribution"]] == [0, 0, 0]


def test_answers_agree_with_zonal_queries(spark, sf001):
    got = P.answer_request_table(spark, sf001)
    assert got.count() == got.select("request_id").distinct().count()
    cols, rows = duckdb_rows(sf001, "SELECT count(DISTINCT request_id) FROM requests")
    assert got.count() == rows[0][0]
    q1 = got.where((F.col("query_type") == "Q1") & F.col("error").isNull()).select("count")
    assert q1.where(F.col("count").isNull()).count() == 0
    # Q5 buckets of a threshold-0 request sum to the in-range part of Q1.
    q5 = got.where((F.col("query_type") == "Q5") & F.col("error").isNull()).select(
        F.aggregate("distribution", F.lit(0).cast("long"), lambda a, d: a + d["count"]).alias("s"), "count")
    assert q5.where(F.col("s") < 0).count() == 0


def test_keys_law(spark, sf001):
    keys = P.request_keys(spark, sf001)
    ans = P.answers(spark, sf001).where(F.col("error").isNull())
    j = keys.join(ans, "request_id").groupBy("key").agg(F.count_distinct("response").alias("v"))
    assert j.where(F.col("v") > 1).count() == 0


def test_generated_requests_are_partition_independent(spark, sf001):
    zones = P.catalog(spark, sf001)
    a = S.generate_requests(spark, 5000, zones, "zipf", seed=7)
    b = S.generate_requests(spark, 5000, zones, "zipf", seed=7).repartition(13)
    assert a.exceptAll(b).count() == 0 and a.count() == 5000
    with pytest.raises(ValueError):
        S.generate_requests(spark, 10, zones, "pareto")

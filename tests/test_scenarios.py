"""Planned load tests against a plain loop over the same traffic."""

from __future__ import annotations

from zonalytics.operators.sampling import generate_requests
from zonalytics.plans.scenarios import run_scenarios
from zonalytics.plans.zonal import catalog


def test_scenarios_equal_a_plain_loop(spark, sf0001):
    n, rows = 800, run_scenarios(spark, sf0001, n=800, seed=3).collect()
    planned = {tuple(r) for r in spark.read.parquet(f"{sf0001}/experiments.parquet").select("distribution", "ttl_s").collect()}
    assert {(r["distribution"], r["ttl_s"]) for r in rows} == planned and len(rows) == len(planned)
    traffic = {name: [tuple(r)[1:] for r in generate_requests(spark, n, catalog(spark, sf0001), name, seed=3)
                      .orderBy("request_id").collect()] for name, _ in planned}
    for row in rows:
        ends, hits = {}, 0
        for number, question in enumerate(traffic[row["distribution"]]):
            now = number * 120
            if now < ends.get(question, 0):
                hits += 1
            else:
                ends[question] = now + row["ttl_s"] * 1000
        assert (row["requests"], row["keys"], row["hits"], row["misses"]) == (n, len(ends), hits, n - hits)
        assert row["hit_rate"] == hits / n

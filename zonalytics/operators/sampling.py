"""Seeded, partition-independent draws: zones from a folded Zipf or uniform law, and
whole request tables in the load client's mix.

Every draw is a function of (seed, row id, stream number) through a 64-bit hash, so a
row gets the same values whatever the partitioning or the order of evaluation; Spark's
``rand(seed)`` would depend on both. Zone draws compare the uniform value with the
cumulative probabilities inlined as a balanced tree of comparisons: no join, and every
step stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.zipf import folded_zipf_weight, ordered_zone_ids

DISTRIBUTIONS = ("zipf", "uniform")
_TWO_53 = float(1 << 53)


def uniform01(seed: int, row_id: Column, stream: int) -> Column:
    """A uniform double in [0, 1) determined by seed, row id and stream number."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), row_id.cast("long"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def zone_probabilities(m: int, distribution: str, s: float = 1.2) -> list[float]:
    """Probabilities of the m ordered zones, computed by Spark's own weight expression
    so that draws and reports share one definition."""
    if distribution not in DISTRIBUTIONS:
        raise ValueError(f"distribution must be one of {DISTRIBUTIONS}, got {distribution!r}")
    if distribution == "uniform":
        return [1.0 / m] * m
    spark = SparkSession.getActiveSession()
    w = spark.range(m).select(folded_zipf_weight(F.col("id"), F.lit(m), F.lit(float(s))).alias("w")) \
        .orderBy("id").collect()
    total = sum(r["w"] for r in w)
    return [r["w"] / total for r in w]


def pick_index(u: Column, probabilities: list[float]) -> Column:
    """Index i with cum[i] <= u < cum[i+1], as a balanced comparison tree."""
    cum, acc = [], 0.0
    for p in probabilities[:-1]:
        acc += p
        cum.append(acc)

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(u < F.lit(cum[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))

    return tree(0, len(probabilities) - 1)


def sample_zones(df: DataFrame, id_col: str, zones: DataFrame, distribution: str = "zipf", s: float = 1.2,
                 seed: int = 0) -> DataFrame:
    """Each row of ``df`` with a seeded zone_id drawn over the ordered catalog."""
    ids = ordered_zone_ids(zones)
    probs = zone_probabilities(len(ids), distribution, s)
    idx = pick_index(uniform01(seed, F.col(id_col), 1), probs)
    return df.withColumn("zone_id", F.element_at(F.array(*[F.lit(z) for z in ids]), idx + 1))


QUERY_TYPES = ["Q1", "Q2", "Q3", "Q4", "Q5"]


def generate_requests(spark: SparkSession, n: int, zones: DataFrame, distribution: str = "zipf", s: float = 1.2,
                      seed: int = 0) -> DataFrame:
    """n requests with ids 0..n-1 in the load client's mix: uniform type, zone from the
    distribution, threshold uniform on [0, 0.9] rounded to two decimals, a different
    uniform second zone for Q4 and 3-10 bins for Q5."""
    ids = ordered_zone_ids(zones)
    m = len(ids)
    probs = zone_probabilities(m, distribution, s)
    rid = F.col("id")
    zone_arr = F.array(*[F.lit(z) for z in ids])
    qt = F.element_at(F.array(*[F.lit(q) for q in QUERY_TYPES]),
                      (F.floor(uniform01(seed, rid, 0) * len(QUERY_TYPES)) + 1).cast("int"))
    zi = pick_index(uniform01(seed, rid, 1), probs)
    conf = F.round(uniform01(seed, rid, 2) * F.lit(0.9), 2)
    other = F.floor(uniform01(seed, rid, 3) * F.lit(max(m - 1, 1))).cast("int")
    zb_idx = F.when(other >= zi, other + 1).otherwise(other)
    bins = (F.floor(uniform01(seed, rid, 4) * 8) + 3).cast("int")
    base = spark.range(0, int(n)).select(rid.alias("request_id"), qt.alias("query_type"), zi.alias("_zi"),
                                         conf.alias("confidence_min"), zb_idx.alias("_zb"), bins.alias("_bins"))
    return base.select(
        "request_id", "query_type", F.element_at(zone_arr, F.col("_zi") + 1).alias("zone_id"),
        F.when((F.col("query_type") == "Q4") & F.lit(m > 1), F.element_at(zone_arr, F.col("_zb") + 1))
        .alias("zone_id_b"),
        "confidence_min", F.when(F.col("query_type") == "Q5", F.col("_bins")).alias("bins"))

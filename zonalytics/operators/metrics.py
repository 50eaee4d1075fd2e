"""Experiment metrics over the request log: hit rate, throughput, latency percentiles,
eviction rate, hit and miss latency and cache efficiency, per run or any grouping.

Each report is one scan and one grouped aggregate (partial aggregation on the map side),
joined to the exact percentiles of the same groups, which take a second scan. Outcomes compare as exact text, so a
row reading ``hit`` or ``HIT `` counts in the total but as neither a hit nor a miss.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import guarded_ratio, nan_to_null, seconds_between
from zonalytics.functions.quantiles import exact_percentiles, magnitude_bucket
from zonalytics.session import work_path

HIT, MISS = "HIT", "MISS"
SOURCE_FOR = {HIT: "cache", MISS: "generador_respuestas"}


def outcome_counts(outcome: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), F.count_if(outcome == HIT).alias("hits"),
            F.count_if(outcome == MISS).alias("misses")]


def class_mean(outcome: Column, latency: Column, label: str, n: Column) -> Column:
    """Mean latency of one outcome class; 0 when the class has no rows."""
    return F.when(n > 0, F.avg(F.when(outcome == label, latency))).otherwise(F.lit(0.0))


def eviction_totals(samples: DataFrame, by: str = "run_id") -> DataFrame:
    """Evictions per run from cumulative counter readings: the last non-null reading
    plus every non-null reading that the next one undercuts (the store restarted)."""
    s = samples.where(F.col("evicted_keys").isNotNull())
    w = Window.partitionBy(by).orderBy("sampled_at")
    nxt = F.lead("evicted_keys").over(w)
    part = F.when(nxt.isNull(), F.col("evicted_keys")).when(nxt < F.col("evicted_keys"), F.col("evicted_keys")).otherwise(0)
    return s.select(by, part.alias("_e")).groupBy(by).agg(F.sum("_e").cast("long").alias("evictions"))


def eviction_series(samples: DataFrame, by: str = "run_id") -> DataFrame:
    """Evictions between consecutive non-null readings and their rate per minute."""
    s = samples.where(F.col("evicted_keys").isNotNull())
    w = Window.partitionBy(by).orderBy("sampled_at")
    prev_v, prev_t = F.lag("evicted_keys").over(w), F.lag("sampled_at").over(w)
    steps = s.select(by, prev_t.alias("from_at"), F.col("sampled_at").alias("to_at"), prev_v.alias("_pv"),
                     F.col("evicted_keys").alias("_v")).where(F.col("from_at").isNotNull())
    evicted = F.when(F.col("_v") < F.col("_pv"), F.col("_v")).otherwise(F.col("_v") - F.col("_pv"))
    minutes = seconds_between(F.col("from_at"), F.col("to_at")) / 60.0
    return steps.select(by, "from_at", "to_at", evicted.cast("long").alias("evicted")).select(
        "*", guarded_ratio(F.col("evicted"), minutes).alias("rate_per_min"))


REPORT_PERCENTILES = {"p50": 0.5, "p95": 0.95}
# How the totals of two parts of a log become those of both.
TOTALS = {"total": F.sum, "hits": F.sum, "misses": F.sum, "first_ts": F.min, "last_ts": F.max,
          "hit_latency": F.sum, "hit_latencies": F.sum, "miss_latency": F.sum, "miss_latencies": F.sum}


def log_totals(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the counts and sums that a report needs besides percentiles; see ``TOTALS``."""
    o, lat = F.col("outcome"), nan_to_null("latency_ms")
    hit, miss = F.when(o == HIT, lat), F.when(o == MISS, lat)
    return log.groupBy(*by).agg(
        *outcome_counts(o), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum(hit).alias("hit_latency"), F.count(hit).alias("hit_latencies"),
        F.sum(miss).alias("miss_latency"), F.count(miss).alias("miss_latencies"))


def report_of(totals: DataFrame, percentiles: DataFrame, evictions: DataFrame | None, by: Sequence[str]) -> DataFrame:
    """The report from each group's totals, its percentiles and its evictions."""
    out = totals.join(percentiles.drop("m"), by, "left")
    if evictions is not None:
        out = out.join(evictions, by, "left")
    else:
        out = out.withColumn("evictions", F.lit(0).cast("long"))
    span = seconds_between(F.col("first_ts"), F.col("last_ts"))
    # A class without rows has latency 0; one whose latencies are all missing has none.
    t_cache = F.when(F.col("hits") > 0, F.try_divide("hit_latency", "hit_latencies")).otherwise(F.lit(0.0))
    t_db = F.when(F.col("misses") > 0, F.try_divide("miss_latency", "miss_latencies")).otherwise(F.lit(0.0))
    out = out.select(
        *by, "total", "hits", "misses", guarded_ratio(F.col("hits"), F.col("total")).alias("hit_rate"),
        guarded_ratio(F.col("total"), span).alias("throughput"), *REPORT_PERCENTILES,
        guarded_ratio(F.coalesce(F.col("evictions"), F.lit(0)), span / 60.0).alias("eviction_rate"),
        t_cache.alias("t_cache"), t_db.alias("t_db"),
    )
    eff = guarded_ratio(F.col("hits") * F.col("t_cache") - F.col("misses") * F.col("t_db"), F.col("total"))
    return out.withColumn("cache_efficiency", eff)


def log_report(log: DataFrame, evictions: DataFrame | None = None, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """The experiment report per group of ``by``.

    total counts every row; hits and misses are exact HIT and MISS rows. throughput and
    eviction_rate divide by the span from first to last ts (0 for a zero span). p50 and
    p95 interpolate linearly over non-null, non-NaN latencies. Nothing is rounded.

    One scan gives the totals by magnitude of latency, a small table that is written once. The
    groups' totals and the places of the percentiles come from it; a second scan finds the percentiles.
    """
    by, lat = list(by), nan_to_null("latency_ms")
    path = work_path(log.sparkSession, "log_totals")
    log_totals(log.withColumn("_b", F.when(lat.isNotNull(), magnitude_bucket(lat))), [*by, "_b"]).write.parquet(path)
    parts = log.sparkSession.read.parquet(path)
    buckets = parts.where(F.col("_b").isNotNull()).select(*by, "_b", F.col("total").alias("_c"))
    pct = exact_percentiles(log, by, "latency_ms", list(REPORT_PERCENTILES.values()), list(REPORT_PERCENTILES), buckets)
    return report_of(parts.groupBy(*by).agg(*[f(c).alias(c) for c, f in TOTALS.items()]), pct, evictions, by)


# Largest number of keys that Spark's frequent-items summary tracks.
MAX_TRACKED = 1_000_000


def frequent_keys(log: DataFrame, by: str, key: str, phi: float, eps: float) -> DataFrame:
    """Keys with at least ``phi`` of a group's rows, found in bounded memory: ``by``, ``key``, events.

    Every such key is reported and none below ``phi - eps``; counts are off by at most ``eps``
    of the group's rows. Each task keeps a summary of the frequent keys per group, whose size
    depends on ``eps`` alone, and summaries are merged. So a group may have any number of keys.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError(f"expected 0 < eps < phi <= 1, not eps={eps}, phi={phi}")
    # A summary with s slots, three quarters of them used, errs by at most 3.5/s of the rows; half of eps is allowed.
    slots = 1 << math.ceil(math.log2(7 / eps))
    tracked, most = slots * 3 // 4, math.ceil(1 / (phi - eps))
    if tracked > MAX_TRACKED:
        raise ValueError(f"eps={eps} is too small for a summary of {MAX_TRACKED} keys")
    top = log.select(by, F.col(key).alias("_key")).groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(_key, {most}, {tracked})").alias("_top"))
    found = top.select(by, "_n", F.inline("_top").alias("_item", "_count"))
    return found.where(F.col("_count") >= (phi - eps / 2) * F.col("_n")).select(
        by, F.col("_item").alias(key), F.col("_count").cast("long").alias("events"))


def key_part(key: Column, i: int) -> Column:
    """The i-th colon-separated part of a key (0-based), or NULL when it has fewer parts."""
    parts = F.split(key, ":", -1)
    return F.when(F.size(parts) > i, parts[i])

"""Exact and approximate percentiles per group, without one large aggregation buffer.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so a run that
holds a third of a large log would need it all in one task's memory. ``exact_percentiles``
finds the same linearly interpolated values in two scans: the first counts values by
magnitude, the second counts the distinct values of only those buckets that hold a wanted
rank. Both counts are combined map-side, so equal values and large groups cost one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import nan_to_null
from zonalytics.session import work_path

# Buckets per factor e of magnitude: values in one bucket differ by at most 0.1%.
BUCKETS_PER_E = 1024
# The logarithm of every positive double lies between -745 and 710.
LOG_OFFSET = 746


def _name(q: float) -> str:
    return "p" + f"{q * 100:g}".replace(".", "_")


def magnitude_bucket(value: Column) -> Column:
    """A number that never falls as ``value`` rises, fine-grained at every magnitude."""
    size = F.floor((F.least(F.log(F.abs(value)), F.lit(710.0)) + LOG_OFFSET) * BUCKETS_PER_E).cast("int")
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0))


def percentile_ranks(buckets: DataFrame, keys: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Where the wanted percentiles lie, given the number of values ``_c`` per group and bucket ``_b``.

    One row for each bucket that holds a wanted rank: the group's number of values ``_m``
    and, for the two neighbouring ranks of percentile i, ``_rlo{i}`` and ``_rhi{i}``, counted
    from the start of the bucket.
    """
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = buckets.select(
        *keys, "_b", "_c", F.sum("_c").over(group).alias("_m"), (F.sum("_c").over(upto) - F.col("_c")).alias("_before"))
    positions = [F.lit(float(q)) * (F.col("_m") - 1).cast("double") for q in qs]
    ranks = {f"_r{side}{i}": rank(pos).cast("long") - F.col("_before")
             for i, pos in enumerate(positions) for side, rank in (("lo", F.floor), ("hi", F.ceil))}
    spots = counts.select(*keys, "_b", "_m", *[F.when((r >= 0) & (r < F.col("_c")), r).alias(n) for n, r in ranks.items()])
    # Written once: joins then know the size in bytes, and broadcast only a small table.
    path = work_path(buckets.sparkSession, "percentile_buckets")
    spots.where(F.coalesce(*ranks).isNotNull()).write.parquet(path)
    return buckets.sparkSession.read.schema(spots.schema).parquet(path)


def percentiles_at(values: DataFrame, spots: DataFrame, keys: Sequence[str], qs: Sequence[float],
                   names: Sequence[str]) -> DataFrame:
    """The percentiles found by ``percentile_ranks``, from ``_w`` occurrences of each value ``_v`` in bucket ``_b``."""
    ranks = [f"_r{side}{i}" for i in range(len(qs)) for side in ("lo", "hi")]
    inside = values.join(spots, [*keys, "_b"]).groupBy(*keys, "_b", "_v").agg(
        F.sum("_w").alias("_n"), *[F.max(c).alias(c) for c in ["_m", *ranks]])
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = inside.withColumn("_upto", F.sum("_n").over(within))
    here = {n: (F.col(n) < F.col("_upto")) & (F.col(n) >= F.col("_upto") - F.col("_n")) for n in ranks}
    found = placed.groupBy(*keys).agg(F.max("_m").alias("_m"), *[F.max(F.when(at, F.col("_v"))).alias(n) for n, at in here.items()])
    outs = []
    for i, (q, n) in enumerate(zip(qs, names)):
        pos, lo, hi = F.lit(float(q)) * (F.col("_m") - 1).cast("double"), F.col(f"_rlo{i}"), F.col(f"_rhi{i}")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(n))
    return found.select(*keys, F.col("_m").alias("m"), *outs)


def bucketed_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The non-null, non-NaN values ``_v`` of each group with their bucket ``_b``."""
    vals = df.select(*keys, nan_to_null(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    return vals.withColumn("_b", magnitude_bucket(F.col("_v")))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                      names: Sequence[str] | None = None, buckets: DataFrame | None = None) -> DataFrame:
    """Per group of ``keys`` (non-null): m = number of values and, for each q, the value at
    position q*(m-1) among the sorted non-null, non-NaN values, interpolated linearly
    between neighbours. Groups without values are absent. ``buckets`` may hold the number of
    values ``_c`` per group and bucket ``_b``, if counted earlier; that saves a scan of ``df``.
    """
    keys = list(keys)
    names = list(names) if names is not None else [_name(q) for q in qs]
    vals = bucketed_values(df, keys, value)
    if buckets is None:
        buckets = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    spots = percentile_ranks(buckets, keys, qs)
    return percentiles_at(vals.withColumn("_w", F.lit(1)), spots, keys, qs, names)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                       names: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Per group: m = number of values and actual values whose rank is within m/accuracy
    of q*m, from Spark's mergeable quantile sketch (bounded memory per group)."""
    keys = list(keys)
    names = list(names) if names is not None else [_name(q) for q in qs]
    v = nan_to_null(F.col(value))
    agg = df.groupBy(*keys).agg(F.count(v).alias("m"),
                                F.percentile_approx(v, [float(q) for q in qs], accuracy).alias("_p"))
    return agg.select(*keys, "m", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])

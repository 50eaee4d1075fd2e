"""Histogram bucket expressions that agree with NumPy's floating-point bin edges."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The smallest double above 1.0: the exclusive upper bound of a histogram's closed last bucket.
ABOVE_ONE = math.nextafter(1.0, 2.0)


def equal_width_edge(i: Column, bins: Column) -> Column:
    """Edge i of ``bins`` equal buckets on [0, 1]: i * (1.0 / bins), and exactly 1.0 at i = bins."""
    b = bins.cast("double")
    return F.when(i >= bins, F.lit(1.0)).otherwise(i.cast("double") * (F.lit(1.0) / b))


def equal_width_bucket(x: Column, bins: Column) -> Column:
    """Bucket of x among ``bins`` equal buckets on [0, 1], NULL outside [0, 1].

    Buckets are half-open except the last, which also holds 1.0. The first guess is
    floor(x * bins); it is then moved by one where the computed edges disagree, as NumPy
    does, so that for five bins 0.6 lands in bucket 2 (edge 3 is 0.6000000000000001).
    """
    g0 = F.least(F.floor(x * bins.cast("double")).cast("int"), bins - 1)
    g = (
        F.when(x < equal_width_edge(g0, bins), g0 - 1)
        .when((g0 < bins - 1) & (x >= equal_width_edge(g0 + 1, bins)), g0 + 1)
        .otherwise(g0)
    )
    return F.when((x >= 0) & (x <= 1), g)


def validate_edges(edges) -> list[float]:
    """At least two strictly increasing finite edges, returned as floats."""
    vals = [float(e) for e in edges]
    if len(vals) < 2 or any(not math.isfinite(v) for v in vals) or any(b <= a for a, b in zip(vals, vals[1:])):
        raise ValueError(f"edges must be at least two strictly increasing finite numbers, got {edges!r}")
    return vals


def explicit_bucket(x: Column, edges: list[float]) -> Column:
    """Bucket i of x with edges[i] <= x < edges[i+1] (the last bucket closed), else NULL.

    Written as a balanced tree of comparisons, so each row costs log2(len(edges)) tests
    inside generated code.
    """
    edges = validate_edges(edges)
    last = len(edges) - 2

    def tree(lo: int, hi: int) -> Column:
        # bucket index in [lo, hi] given edges[lo] <= x < edges[hi + 1]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(edges[mid]), tree(lo, mid - 1)).otherwise(tree(mid, hi))

    inside = (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1]))
    return F.when(x == F.lit(edges[-1]), F.lit(last)).when(inside, tree(0, last))

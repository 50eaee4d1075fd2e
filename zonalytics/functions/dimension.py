"""Helpers for small dimension tables (zones, runs, cut points)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000
# Dimension tables up to this many rows may be held as a local relation in the plan.
LOCAL_ROW_LIMIT = 10_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension table only after a bounded count; larger ones are shuffled.

    The count stops at limit + 1 rows, so a large table costs one partial scan.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def localize_if_small(df: DataFrame, limit: int = LOCAL_ROW_LIMIT) -> DataFrame:
    """A small dimension table as a local relation, so later plans that read it several
    times (literal predicates, broadcasts) do not rescan and re-validate its source.
    Tables above ``limit`` rows are returned unchanged."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return df
    return df.sparkSession.createDataFrame(rows, df.schema)

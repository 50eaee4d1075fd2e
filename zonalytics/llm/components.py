"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.tables import stored


def _tied_to_lowest(pairs: DataFrame) -> DataFrame:
    """For each ``u``, tie all of its ``v`` to the smallest of them, and ``u`` too."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def _larger_to_lowest(pairs: DataFrame) -> DataFrame:
    """For each node, tie its larger neighbours to the smallest node among it and its neighbours."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return (
        both.where("v > u")
        .join(lowest, "u")
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``component``.

    ``a`` and ``b`` name the two ends of a link. A component is named by its smallest node.
    Links with a null end and links of a node to itself say nothing and are ignored; nodes
    without another link are therefore absent. Repeated links count once.

    Alternates two steps that keep the components and turn them into stars (every node tied
    to the smallest one). Both aggregate before they shuffle and join on the node, so a node
    with very many links is split by adaptive execution. Each pass is written to the shared
    work folder; the loop ends when a pass changes nothing.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    stars, before = stored(pairs.distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = stored(_tied_to_lowest(_larger_to_lowest(stars)), "links")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

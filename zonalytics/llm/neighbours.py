"""Near-duplicate vectors, found in the leaves of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.components import connected_components
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

COSINE = 0.93
TREES = 6
#: Vectors that the trees' splits are fitted on; every vector is then sorted into them.
FITTED_ON = 20_000
LEAF_ROWS = 2000
#: Vectors of one label and leaf compared in one task; larger leaves are compared in blocks.
BLOCK_ROWS = 3000


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors at length one, in double precision, with zeros up to ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Forest:
    """Trees of random splits at the median; vectors near a split go to both sides."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, trees: int, cosine: float) -> None:
        self.random = np.random.default_rng(11)
        self.width = sample.shape[1]
        # Two linked vectors differ by about twice this much along a random direction, or less.
        self.spill = np.sqrt((2 - 2 * cosine) / max(1, self.width)) / 2
        self.leaf_rows, self.leaves = max(leaf_rows, 4.0), 0
        self.trees = [self._grow(sample) for _ in range(trees)]

    def _grow(self, rows: np.ndarray) -> tuple | int:
        if len(rows) > self.leaf_rows:
            way = self.random.standard_normal(self.width)
            way /= np.linalg.norm(way)
            along = rows @ way
            middle = np.median(along)
            low, high = along <= middle + self.spill, along > middle - self.spill
            if max(low.sum(), high.sum()) < 0.9 * len(rows):
                return way, middle, self._grow(rows[low]), self._grow(rows[high])
        self.leaves += 1
        return self.leaves - 1

    def sort(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they belong to, several for most rows."""
        found, todo = [], [(tree, np.arange(len(rows))) for tree in self.trees]
        while todo:
            node, some = todo.pop()
            if isinstance(node, tuple):
                way, middle, left, right = node
                along = rows[some] @ way
                todo += [(left, some[along <= middle + self.spill]), (right, some[along > middle - self.spill])]
            elif len(some):
                found.append((some, np.full(len(some), node)))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


#: Leaves that vectors are compared by at once.
LEAVES_AT_ONCE = 2048


def _share_earlier(leaves: pa.Array, leaf: int) -> np.ndarray:
    """Whether two rows also share a leaf with a smaller number."""
    sizes = leaves.value_lengths().to_numpy(zero_copy_only=False)
    values, row = leaves.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)
    row, values = row[values < leaf], values[values < leaf]
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    # Most leaves hold one of these rows only, and no pair.
    row, column = row[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    share = np.zeros((len(sizes), len(sizes)), dtype=bool)
    for begin in range(0, int((times > 1).sum()), LEAVES_AT_ONCE):
        some = (column >= begin) & (column < begin + LEAVES_AT_ONCE)
        belongs = np.zeros((len(sizes), LEAVES_AT_ONCE), dtype=np.float32)
        belongs[row[some], column[some] - begin] = 1
        share |= belongs @ belongs.T > 0
    return share


def linked_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is the row's own id). Vectors that are null, empty, zero or hold a
    null or non-finite number link with nothing, nor do rows with a null label; vectors of
    different length are never compared. Ids are integers, one to a row.

    Equal vectors are one class, counted and not paired. Classes are sorted into the leaves of
    several trees; those of one leaf are compared exactly, each pair only in the first leaf
    it shares, so links count once without being listed. Leaves hand on counts and, for
    each vector, the smallest one it is connected to there. A link at the threshold is
    separated in one tree with a chance of about one in five, so six trees miss almost none.
    """
    value = F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    good = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    classes = stored(
        rows.where(good).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("times")), "vectors"
    )
    total, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    sample = classes.orderBy(F.xxhash64("first")).limit(FITTED_ON).select("vector").toArrow()["vector"].combine_chunks()
    forest = Forest(unit_rows(sample, width), leaf_rows * len(sample) / max(1, total), trees, cosine)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, leaf = shared.value.sort(unit_rows(batch.column(1), width))
                order = np.lexsort((leaf, row))
                ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))
                leaves = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(leaf[order], pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), leaves], names=["first", "leaves"])

    leaves = classes.select("first", "vector").mapInArrow(sort, "first long, leaves array<int>")
    placed = stored(
        classes.join(leaves, "first").select("*", F.size("vector").alias("width"), F.explode("leaves").alias("leaf")), "leaves"
    )
    place = ["label", "width", "leaf"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(blocks, place)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first, times, own = (table[c].to_numpy() for c in ("first", "times", "own"))
        units = unit_rows(table["vector"].combine_chunks(), width)
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        # Only vectors that are near another need their leaves compared.
        close = np.flatnonzero(near.any(axis=1))
        leaves = table["leaves"].combine_chunks().take(pa.array(close))
        near[np.ix_(close, close)] &= ~_share_earlier(leaves, table["leaf"][0].as_py())
        if table["low"][0].as_py() != table["high"][0].as_py():
            near &= own[:, None] != own
        lowest, before = first.copy(), None
        a, b = np.nonzero(near)
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
        some = np.flatnonzero(near.any(axis=1))
        return pa.table({"first": first[some], "links": (near @ times)[some], "lowest": lowest[some]})

    found = stored(
        dealt.select("first", "vector", "times", "leaves", "own", *place, "low", "high")
        .groupBy(*place, "low", "high")
        .applyInArrow(compare, "first long, links long, lowest long"),
        "vector-links",
    )
    groups = connected_components(found, "first", "lowest").withColumnRenamed("node", "first")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    named = classes.join(links, "first", "left").join(groups, "first", "left").select(
        "label", "vector", F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
    )
    linked = rows.where(good).join(named, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings", ("vec_id", "embedding", "label")))

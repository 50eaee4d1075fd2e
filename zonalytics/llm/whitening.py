"""Whitening vectors: directions of equal variance, from integer-scaled embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonalytics.llm.singular import right_singular_vectors
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

#: Triangular factors that one task reduces to one.
FACTORS_AT_ONCE = 64
#: Rows beyond which an exact sum of squares could leave 64 bits are added up as Python integers.
EXACT_BITS = 62


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(fit: DataFrame, width: int) -> np.ndarray:
    """The exact sum of each dimension, as Python integers."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            safe = np.abs(x.astype(float)).max(initial=0.0) * len(x) < 2.0**EXACT_BITS
            total += (x if safe else x.astype(object)).sum(axis=0).astype(object)
        totals = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), totals], names=["dimension", "total"])

    parts = fit.select("x").mapInArrow(add, "dimension int, total decimal(38,0)")
    rows = parts.groupBy("dimension").agg(F.sum("total").cast("string").alias("total")).collect()
    return np.array([int(r["total"]) for r in sorted(rows, key=lambda r: r["dimension"])], dtype=object)


def _reduced(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    """The triangular factor of all blocks on top of each other."""
    factor = np.zeros((width, width))
    for block in blocks:
        factor = np.linalg.qr(np.concatenate([factor, block]), mode="r")
    return factor


def _centred_factor(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows.

    Every task reduces its rows block by block; factors are then reduced in groups until one
    is left, so no task and no step on the driver sees more than ``FACTORS_AT_ONCE`` of them.
    """
    width = len(mean)

    def factor_of(blocks: Iterable[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_reduced(blocks, width).tobytes()], pa.binary())], names=["factor"])

    def of_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield factor_of(_matrix(b.column(0), width) - mean for b in batches)

    def of_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield factor_of(np.frombuffer(f, dtype=float).reshape(width, width) for b in batches for f in b.column(0).to_pylist())

    factors = stored(fit.select("x").mapInArrow(of_rows, "factor binary"), "factors")
    while (n := factors.count()) > FACTORS_AT_ONCE:
        groups = factors.repartition(-(-n // FACTORS_AT_ONCE))
        factors = stored(groups.mapInArrow(of_factors, "factor binary"), "factors")
    parts = [np.frombuffer(r["factor"], dtype=float).reshape(width, width) for r in factors.toLocalIterator()]
    return _reduced(parts, width)


def whitened_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256
) -> DataFrame:
    """Project vectors on their strongest directions, each scaled to unit variance.

    Entries become integers, ``floor(scale * c)``; directions are fitted on each distinct
    integer vector once. Returns a row per vector and component (from 1, by falling variance):
    ``id_col``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean times ``n`` squared, exact; null beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (the largest difference between
    the covariance of the whitened fit vectors and the identity, measured over all of them).

    Null vectors and those with null, NaN or infinite entries are left out, as are vectors
    shorter or longer than the most frequent length (the longest such on a tie). Directions
    without variance are no components, so an empty table or equal vectors give no rows. Null
    ids and repeated rows are rows like any other. Entries beyond 64 bits count as the limit.

    Means come first; then blocks of centred rows are reduced to one triangular factor, whose
    singular values and vectors are found on the driver from ``width * width`` numbers.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long"))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), x.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    id_type = vectors.schema[id_col].dataType
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [id_type, T.IntegerType(), T.LongType(), T.DecimalType(38, 0), *[T.DoubleType()] * 3]
    schema = T.StructType([T.StructField(a, b) for a, b in zip(names, kinds)])

    sizes = distinct.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width, n = common["width"], common["count"]
    fit, rows = distinct.where(F.size("x") == width), rows.where(F.size("x") == width)
    totals = _totals(fit, width)
    mean = np.array([t / n for t in totals], dtype=float)
    values, directions = right_singular_vectors(_centred_factor(fit, mean), components)
    used = int((values[: directions.shape[1]] > values[0] * np.finfo(float).eps * width).sum())
    shares = values[:used] / values.sum() if used else values[:0]
    projection = directions[:, :used] * np.sqrt(n / values[:used])

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((used, used))
        for batch in batches:
            white = (_matrix(batch.column(0), width) - mean) @ projection
            total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "total"])

    sums = fit.select("x").mapInArrow(products, "i long, j long, total double").groupBy("i", "j")
    difference = F.abs(F.sum("total") / n - F.when(F.col("i") == F.col("j"), 1).otherwise(0))
    error = sums.agg(difference.alias("difference")).agg(F.max("difference")).first()[0] if used else 0.0

    def deviations(x: np.ndarray) -> list[Decimal | None]:
        limit = (np.abs(x.astype(float)).max(initial=0.0) * n + float(max(map(abs, totals)))) ** 2 * width
        if limit < 2.0**EXACT_BITS:
            away = x * n - totals.astype(np.int64)
            return [Decimal(d) for d in (away * away).sum(axis=1).tolist()]
        away = x.astype(object) * n - totals
        return [Decimal(d) if d < 10**38 else None for d in (away * away).sum(axis=1).tolist()]

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            at = np.repeat(np.arange(len(x)), used)
            ids, exact = batch.column(0).take(pa.array(at)), pa.array(deviations(x), pa.decimal128(38, 0))
            columns = [
                ids,
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(at), n)),
                exact.take(pa.array(at)),
                pa.array(((x - mean) @ projection).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(at), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(whiten, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of all ``embeddings``; null where a deviation leaves 64 bits."""
    found = whitened_vectors(read_table(spark, data_dir, "embeddings", ("vec_id", "embedding")))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))

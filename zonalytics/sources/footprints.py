"""Building footprints: reading by column name and the cleaned working set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import nan_to_null
from zonalytics.sources.tables import require_columns

POINT_COLUMNS = ["latitude", "longitude", "area_in_meters", "confidence"]


def select_points(raw: DataFrame) -> DataFrame:
    """The four footprint columns found by name and typed as double (NaN kept as read).

    Filters placed on this frame still reach the Parquet scan, because the columns are
    plain references; call ``clean_points`` after filtering to turn NaN into NULL.
    """
    require_columns(raw, POINT_COLUMNS, "footprints")
    return raw.select(*[F.col(c).try_cast("double").alias(c) if dict(raw.dtypes)[c] != "double" else F.col(c)
                        for c in POINT_COLUMNS])


def clean_points(points: DataFrame) -> DataFrame:
    """NaN becomes NULL in all four footprint columns."""
    return points.select(*[nan_to_null(c).alias(c) for c in POINT_COLUMNS],
                         *[c for c in points.columns if c not in POINT_COLUMNS])


def write_footprints_csv(footprints: DataFrame, path: str) -> None:
    """Write all columns as gzip CSV with a header, sorted by name; NULL and NaN are empty.

    Every field is quoted, so polygon text can hold commas, quotes and line breaks.
    """
    kinds = dict(footprints.dtypes)
    columns = [(nan_to_null(c) if kinds[c] == "double" else F.col(c)).alias(c) for c in sorted(footprints.columns)]
    footprints.select(*columns).write.csv(path, header=True, compression="gzip", quoteAll=True, escape='"')


def read_footprints_csv(spark: SparkSession, path: str) -> DataFrame:
    """A footprint export as CSV with a header (gzip is read transparently).

    Columns are found by header name, so their order doesn't matter and others are dropped.
    Empty fields and NaN become NULL. A missing file or column fails. A gzip file is read by
    one task, so convert an export into a table once before querying it repeatedly.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    require_columns(raw, POINT_COLUMNS, path)
    return clean_points(raw.select(*[F.col(c).try_cast("double").alias(c) for c in POINT_COLUMNS]))

"""Reading the Parquet tables of a data folder by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail early, naming the table, when a column the job reads by name is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, required: Iterable[str] = ()) -> DataFrame:
    return require_columns(spark.read.parquet(table_path(base_dir, name)), required, name)

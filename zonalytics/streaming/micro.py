"""Micro-batch plumbing shared by the streaming jobs.

Every streaming job here is a Structured Streaming query whose sink is ``foreachBatch``.
A batch writes each of its outputs into its own folder ``<output>/batch_id=<n>`` with
overwrite, and any state it carries to the next batch the same way. When a query is
stopped or fails, Spark replays the uncommitted batch with the same input from its
checkpoint; the replay overwrites what the failed attempt wrote, and a batch always
reads the state of the latest earlier batch, so outputs are exactly once. The carried
state is small by design (a watermark, the windows or periods that can still change).
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonalytics.functions.columns import to_micros
from zonalytics.sources.tables import table_path

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a folder (those matching ``file_glob``), read with
    a fixed schema so columns bind by name; ``max_files`` caps files per batch."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One table of a data folder read as a stream (the folder's other tables ignored).

    A table is a single file or a folder of files; both give the same rows."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    location, fs = _fs(spark, path)
    if fs.getFileStatus(location).isDirectory():
        return file_stream(spark, path, schema, max_files=max_files)
    return file_stream(spark, data_dir, schema, f"{name}.parquet", max_files)


def run_to_end(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, checkpointed under ``root``;
    rerunning with the same root continues after the last committed batch."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with an output folder under ``folder``, ascending."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={int(batch_id)}")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_state(spark: SparkSession, folder: str, before: int, schema) -> DataFrame:
    """The state written by the latest batch before ``before`` (empty if none)."""
    earlier = [b for b in batch_ids(spark, folder) if b < before]
    if not earlier:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(f"{folder}/{BATCH}={earlier[-1]}")


def latest_state(spark: SparkSession, folder: str, schema, upto: int = 2 ** 62) -> DataFrame:
    """The newest state, or that of batch ``upto`` if later ones exist."""
    return read_state(spark, folder, upto + 1, schema)


def read_outputs(spark: SparkSession, folder: str, schema, upto: int | None = None,
                 only: Collection[int] | None = None) -> DataFrame:
    """All batch outputs of ``folder``, or those up to batch ``upto``, or of the batches ``only``."""
    ids = [b for b in batch_ids(spark, folder) if (upto is None or b <= upto) and (only is None or b in only)]
    if not ids:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{BATCH}={b}" for b in ids])


WATERMARK_SCHEMA = "max_us long"


def previous_max(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Largest event time (microseconds) seen by the batches before ``batch_id``."""
    rows = read_state(spark, f"{root}/_watermark", batch_id, WATERMARK_SCHEMA).collect()
    return rows[0]["max_us"] if rows else None


def split_late(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, ts: str,
               lateness_s: float) -> tuple[DataFrame, int | None]:
    """Write the batch's late rows (event time more than ``lateness_s`` before the
    largest seen in earlier batches) to ``root/late`` and return (on-time rows, the new
    largest event time). Call ``commit_watermark`` once the batch's outputs are written."""
    prev = previous_max(spark, root, batch_id)
    t = to_micros(F.col(ts))
    late = F.lit(False) if prev is None else F.coalesce(t < F.lit(prev - int(lateness_s * 1_000_000)), F.lit(False))
    write_batch(batch.where(late), f"{root}/late", batch_id)
    seen = batch.agg(F.max(t).alias("m")).first()["m"]
    new = prev if seen is None else seen if prev is None else max(prev, seen)
    return batch.where(~late), new


def commit_watermark(spark: SparkSession, root: str, batch_id: int, max_us: int | None) -> None:
    if max_us is not None:
        write_batch(spark.createDataFrame([(int(max_us),)], WATERMARK_SCHEMA), f"{root}/_watermark", batch_id)

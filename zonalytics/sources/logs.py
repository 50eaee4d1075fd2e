"""The request log: Parquet tables, and the CSV files the log writer produces.

The CSV form carries the service's wire names (timestamp, evento, key, latencia_ms,
fuente). Reading finds columns by header name after trimming the names; values are never
trimmed. Timestamps with and without a fraction both parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import nan_to_null, to_micros
from zonalytics.sources.tables import require_columns

LOG_COLUMNS = ["ts", "run_id", "outcome", "key", "latency_ms", "source"]

# Log column -> the name the log writer uses in its CSV header.
WIRE_NAMES = {"ts": "timestamp", "outcome": "evento", "key": "key", "latency_ms": "latencia_ms", "source": "fuente"}

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
GUESS_FOLDER_TYPES = "spark.sql.sources.partitionColumnTypeInference.enabled"


def request_log(raw: DataFrame) -> DataFrame:
    """The six log columns of a log table, found by name; fails without an outcome column."""
    require_columns(raw, ["outcome"], "request log")
    require_columns(raw, LOG_COLUMNS, "request log")
    return raw.select(*LOG_COLUMNS)


def _write_options(writer, line_sep: str = "\n"):
    return (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("lineSep", line_sep).option("escape", '"')
            .option("timestampNTZFormat", ISO_MICROS).option("timestampFormat", ISO_MICROS))


def write_log_csv(log: DataFrame, path: str, header_pad: str = "", line_sep: str = "\n",
                  drop_zero_fraction: bool = False, append: bool = False) -> None:
    """Write the log as CSV, one folder per run (``run_id=<id>``), in the wire names.

    Timestamps keep six fraction digits; with ``drop_zero_fraction`` a whole second is
    written without a fraction, as Python's isoformat does. NULL and NaN become empty
    fields. ``header_pad`` surrounds each header name, as some writers pad them. With
    ``append`` the rows go to further files of each run, and earlier lines stay as they are.
    """
    ts = F.col("ts")
    fraction = F.pmod(to_micros(ts), F.lit(1_000_000))
    seconds = F.replace(F.substring(ts.cast("string"), 1, 19), F.lit(" "), F.lit("T"))
    ts_text = F.concat(seconds, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    if drop_zero_fraction:
        ts_text = F.when(fraction == 0, seconds).otherwise(ts_text)
    cols = [ts_text.alias(f"{header_pad}{WIRE_NAMES['ts']}{header_pad}")]
    for c in ["outcome", "key", "latency_ms", "source"]:
        v = nan_to_null(c) if c == "latency_ms" else F.col(c)
        cols.append(v.alias(f"{header_pad}{WIRE_NAMES[c]}{header_pad}"))
    out = log.select(*cols, "run_id")
    mode = "append" if append else "error"
    _write_options(out.write.mode(mode).partitionBy("run_id"), line_sep).csv(path)


def read_log_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read log CSV files by trimmed header name into the six log columns.

    A ``run_id=<id>`` folder layout supplies run_id; fails when no evento column exists.
    With ``line_breaks`` values may hold line breaks; each file is then read by one task.
    """
    reader = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False).option("escape", '"')
              .option("multiLine", line_breaks))
    # Run ids in folder names are text: "007" must not become 7.
    guesses = spark.conf.get(GUESS_FOLDER_TYPES)
    spark.conf.set(GUESS_FOLDER_TYPES, "false")
    try:
        raw = reader.csv(path)
    finally:
        spark.conf.set(GUESS_FOLDER_TYPES, guesses)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    if "evento" not in raw.columns:
        raise ValueError(f"log CSV at {path} has no evento column; it has {raw.columns}")
    require_columns(raw, ["timestamp", "key", "latencia_ms", "fuente"], path)
    run = F.col("run_id").cast("string") if "run_id" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        F.col("timestamp").try_cast("timestamp_ntz").alias("ts"),
        run.alias("run_id"),
        F.col("evento").alias("outcome"),
        F.col("key"),
        F.col("latencia_ms").try_cast("double").alias("latency_ms"),
        F.col("fuente").alias("source"),
    )

"""The streamed report: any run id, and a failure in the middle of a batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonalytics.operators import metrics as M
from zonalytics.plans.logs import REPORT_COLUMNS
from zonalytics.plans.streams import REPORT_SCHEMA
from zonalytics.streaming import logs as L
from zonalytics.streaming.micro import file_stream


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*REPORT_COLUMNS).collect()), key=str)


def test_report_survives_a_failed_batch(spark, tmp_path, monkeypatch):
    runs = F.element_at(F.array(*map(F.lit, ("007", "7", "run-1")), F.lit(None)), (F.col("id") % 4 + 1).cast("int"))
    outcomes = F.element_at(F.array(*map(F.lit, ("HIT", "MISS", "hit"))), (F.col("id") % 3 + 1).cast("int"))
    latency = F.when(F.col("id") % 17 == 0, float("nan")).when(F.col("id") % 13 > 0, F.pmod(F.hash("id"), F.lit(500)) / 8)
    log = spark.range(4000).select(
        F.timestamp_seconds(1_772_000_000 + F.col("id") * 7).cast("timestamp_ntz").alias("ts"), runs.alias("run_id"),
        outcomes.alias("outcome"), F.lit("Q3:Z7:conf=0.0").alias("key"), latency.alias("latency_ms"), F.lit("cache").alias("source"))
    source, root = str(tmp_path / "log"), str(tmp_path / "job")
    log.repartition(4).write.parquet(source)
    evictions = spark.createDataFrame([("7", 30)], "run_id string, evictions long")
    write, failed = L.write_batch, []

    def fail_once(df, folder, batch_id):
        if batch_id == 2 and folder.endswith("/report") and not failed:
            failed.append(folder)
            raise RuntimeError("lost in the middle of a batch")
        write(df, folder, batch_id)

    monkeypatch.setattr(L, "write_batch", fail_once)
    with pytest.raises(Exception, match="lost in the middle"):
        L.log_report(file_stream(spark, source, log.schema, max_files=1), root, evictions)
    L.log_report(file_stream(spark, source, log.schema, max_files=1), root, evictions)
    found = L.current_report(spark, root, REPORT_SCHEMA)
    assert found.count() == 4 and failed
    assert rows(found) == rows(M.log_report(log, evictions))

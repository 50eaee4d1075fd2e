"""Streaming jobs: equal to their batch forms over ordered micro-batches, exact late-row
side outputs over shuffled ones, and no loss or repeat across a stop and a restart."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonalytics.operators.expiry import ttl_periods
from zonalytics.plans import logs as LP
from zonalytics.plans import posts as PP
from zonalytics.plans import requests as Q
from zonalytics.plans import results as RS
from zonalytics.streaming import logs as L
from zonalytics.streaming import serve as S
from zonalytics.streaming.micro import file_stream


def _split(df, folder, parts, ordered_by=None):
    """Write ``df`` as ``parts`` Parquet files whose modification times follow their order."""
    out = str(folder) + "_tmp"
    (df.repartitionByRange(parts, ordered_by) if ordered_by else df.repartition(parts)).write.parquet(out)
    files = sorted(glob.glob(f"{out}/part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, f in enumerate(files):
        dst = os.path.join(folder, f"part-{i:05d}.parquet")
        shutil.copyfile(f, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(dst)
    return paths


def _stage(paths, source, upto):
    """Copy the first ``upto`` files into the folder the stream reads."""
    os.makedirs(source, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(source, os.path.basename(p))
        if not os.path.exists(dst):
            shutil.copy2(p, dst)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def log(spark, sf001):
    return LP.log_table(spark, sf001)


def test_ttl_stream_ordered_with_restart(spark, log, tmp_path):
    paths = _split(log, tmp_path / "files", 6, "ts")
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    schema = log.schema
    _stage(paths, source, 3)
    L.ttl_periods(file_stream(spark, source, schema, max_files=1), root, 300, 600)
    _stage(paths, source, 6)
    L.ttl_periods(file_stream(spark, source, schema, max_files=1), root, 300, 600)
    assert L.late_rows(spark, root).count() == 0
    cols = ["run_id", "key", "period_start", "period_end", "events"]
    got = L.ttl_periods_result(spark, root, 300)
    assert _rows(got, cols) == _rows(ttl_periods(log, ["run_id", "key"], "ts", 300), cols)


def test_ttl_stream_shuffled_sets_late_rows_aside(spark, log, tmp_path):
    paths = _split(log, tmp_path / "files", 5)
    root = str(tmp_path / "job")
    source = str(tmp_path / "src")
    _stage(paths, source, 5)
    L.ttl_periods(file_stream(spark, source, log.schema, max_files=1), root, 300, 600)
    late = L.late_rows(spark, root)
    assert late.count() > 0
    kept = log.exceptAll(late)
    cols = ["run_id", "key", "period_start", "period_end", "events"]
    assert _rows(L.ttl_periods_result(spark, root, 300), cols) == \
        _rows(ttl_periods(kept, ["run_id", "key"], "ts", 300), cols)


def test_window_metrics_equal_per_minute_counts(spark, log, tmp_path):
    paths = _split(log, tmp_path / "files", 4, "ts")
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    _stage(paths, source, 2)
    L.window_metrics(file_stream(spark, source, log.schema, max_files=1), root)
    _stage(paths, source, 4)
    L.window_metrics(file_stream(spark, source, log.schema, max_files=1), root)
    got = L.window_result(spark, root)
    assert got.select("run_id", "window_start").distinct().count() == got.count()
    exp = log.groupBy("run_id", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == "HIT").alias("hits"))
    assert _rows(got, ["run_id", "window_start", "events", "hits"]) == _rows(exp, ["run_id", "window_start", "events",
                                                                                  "hits"])


def test_top_keys_ordered(spark, log, tmp_path):
    paths = _split(log, tmp_path / "files", 3, "ts")
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    _stage(paths, source, 3)
    L.top_keys(file_stream(spark, source, log.schema, max_files=1), root)
    got = L.top_keys_result(spark, root)
    from pyspark.sql.window import Window
    counts = log.groupBy("run_id", F.from_unixtime(F.floor(F.unix_timestamp(F.col("ts").cast("timestamp")) / 300) * 300)
                         .cast("timestamp_ntz").alias("window_start"), "key").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("run_id", "window_start").orderBy(F.col("events").desc(), F.col("key"))
    exp = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    cols = ["run_id", "window_start", "rank", "key", "events"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_log_report_equals_batch_report(spark, log, sf001, tmp_path):
    paths = _split(log, tmp_path / "files", 4)
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    _stage(paths, source, 2)
    L.log_report(file_stream(spark, source, log.schema, max_files=1), root, LP.evictions(spark, sf001))
    _stage(paths, source, 4)
    L.log_report(file_stream(spark, source, log.schema, max_files=1), root, LP.evictions(spark, sf001))
    from zonalytics.plans.streams import REPORT_SCHEMA
    got = {r["run_id"]: r for r in L.current_report(spark, root, REPORT_SCHEMA).collect()}
    exp = {r["run_id"]: r for r in LP.experiment_report(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    for run, e in exp.items():
        for c in LP.REPORT_COLUMNS[1:]:
            assert got[run][c] == pytest.approx(e[c], rel=1e-9, abs=1e-12), (run, c)


def test_ingest_each_post_once(spark, sf001, tmp_path):
    posts = PP.post_table(spark, sf001)
    paths = _split(posts, tmp_path / "files", 4)
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    _stage(paths, source, 1)
    L.ingest_posts(file_stream(spark, source, posts.schema, max_files=1), root)
    _stage(paths, source, 4)
    L.ingest_posts(file_stream(spark, source, posts.schema, max_files=1), root)
    good, bad = L.ingested(spark, root)
    exp_good, exp_bad = PP.split_posts(posts)
    cols = ["ts", "run_id", "outcome", "key", "latency_ms", "source"]
    assert _rows(good, cols) == _rows(exp_good, cols)
    assert good.count() + bad.count() == posts.count()


def test_serve_stream_laws(spark, sf001, tmp_path):
    reqs = Q.request_table(spark, sf001)
    paths = _split(reqs, tmp_path / "files", 4, "ts")
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    args = (Q.footprint_points(spark, sf001), Q.catalog(spark, sf001), RS.run_settings(spark, sf001))
    _stage(paths, source, 2)
    S.serve_requests(file_stream(spark, source, reqs.schema, max_files=1), root, *args)
    _stage(paths, source, 4)
    S.serve_requests(file_stream(spark, source, reqs.schema, max_files=1), root, *args)
    out = S.served(spark, root)
    n = reqs.select("request_id").distinct().count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    valid = out.where(F.col("outcome") != "ERROR").join(reqs.dropDuplicates(["request_id"]).select("request_id", "ts"),
                                                        "request_id")
    first = valid.groupBy("run_id", "key").agg(F.min(F.struct("ts", "request_id")).alias("f"))
    firsts = valid.join(first, (valid["run_id"] == first["run_id"]) & (valid["key"] == first["key"])
                        & (valid["request_id"] == first["f.request_id"]))
    assert firsts.where(F.col("outcome") != "MISS").count() == 0
    store = S.stored(spark, root)
    hits = valid.where(F.col("outcome") == "HIT").alias("h")
    covered = hits.join(store.alias("s"), (F.col("h.run_id") == F.col("s.run_id")) & (F.col("h.key") == F.col("s.key"))
                        & (F.col("s.written_at") <= F.col("h.ts")) & (F.col("h.ts") < F.col("s.expires_at")),
                        "left_semi")
    assert covered.count() == hits.count()
    misses = valid.where(F.col("outcome") == "MISS")
    assert store.count() == misses.count()
    ans = Q.answers(spark, sf001).select("request_id", "response")
    mismatch = out.join(ans, "request_id").where(out["response"] != ans["response"])
    assert mismatch.count() == 0


def test_serve_stream_after_a_failed_batch_and_late_copies(spark, sf0001, tmp_path, monkeypatch):
    """A failure inside a batch loses and repeats nothing; expired results aren't read again, late requests are."""
    reqs = Q.request_table(spark, sf0001)
    paths = _split(reqs, tmp_path / "files", 5, "ts")
    paths.append(str(tmp_path / "files" / "part-99999.parquet"))
    shutil.copyfile(paths[0], paths[-1])  # every request of the first file once more, after all others
    os.utime(paths[-1], (1_700_000_099, 1_700_000_099))
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    _stage(paths, source, 6)
    args = (Q.footprint_points(spark, sf0001), Q.catalog(spark, sf0001), RS.run_settings(spark, sf0001))
    write, read, failed, seen = S.write_batch, S.earlier_rows, [], {}

    def fail_once(df, folder, batch_id):
        if batch_id == 3 and folder.endswith("/request_log") and not failed:
            failed.append(folder)
            raise RuntimeError("lost in the middle of a batch")
        write(df, folder, batch_id)

    def counted(session, folder, batch_id, first_ts):
        answered, stored = read(session, folder, batch_id, first_ts)
        seen[batch_id] = len(answered.inputFiles()), answered.count()
        return answered, stored

    monkeypatch.setattr(S, "write_batch", fail_once)
    monkeypatch.setattr(S, "earlier_rows", counted)
    with pytest.raises(Exception, match="lost in the middle"):
        S.serve_requests(file_stream(spark, source, reqs.schema, max_files=1), root, *args)
    S.serve_requests(file_stream(spark, source, reqs.schema, max_files=1), root, *args)
    out = S.served(spark, root)
    assert failed and out.count() == out.select("request_id").distinct().count() == reqs.select("request_id").distinct().count()
    misses = out.where("outcome = 'MISS'").count()
    assert S.stored(spark, root).count() == misses
    first = spark.read.parquet(paths[0]).select("request_id").distinct().count()
    assert seen[4][1] < first < seen[5][1]  # ordered batches read next to nothing, the late copies all they need


def test_serve_stream_answers_a_batch_once_and_reads_no_output_back(spark, sf0001, tmp_path, monkeypatch):
    """Answers are kept while they are counted and joined; how far a batch reaches is noted as it is written."""
    attach, read, kept, batches = S.R.attach_answers, S.read_outputs, [], []

    def attached(labelled, answers):
        kept.append(answers.is_cached)
        return attach(labelled, answers)

    def reading(session, folder, schema, only=None):
        batches.append(only)
        return read(session, folder, schema, only=only)

    monkeypatch.setattr(S.R, "attach_answers", attached)
    monkeypatch.setattr(S, "read_outputs", reading)
    root = str(tmp_path / "job")
    S.serve_requests(file_stream(spark, sf0001, Q.request_table(spark, sf0001).schema, "requests.parquet"), root,
                     Q.footprint_points(spark, sf0001), Q.catalog(spark, sf0001), RS.run_settings(spark, sf0001))
    assert kept == [True] and batches == [[], []]
    until = spark.read.parquet(f"{root}/reach").first()
    assert until["answered_until"] == spark.read.parquet(f"{root}/answered").agg(F.max("ts")).first()[0]
    assert until["stored_until"] == S.stored(spark, root).agg(F.max("expires_at")).first()[0]


def test_serve_stream_of_invalid_and_odd_requests(spark, sf0001, tmp_path):
    """The requests are made up: a batch without any valid one stores nothing, and empty bodies are errors."""
    at, zone = datetime(2026, 3, 9, 10), Q.catalog(spark, sf0001).first()["zone_id"]
    good = f'{{"tipo": "Q1", "zona_id": "{zone}"}}'
    batches = [[(1, "r", at, at, None), (2, "r", at, at, "no json"), (2, "r", at, at, "no json")],
               [(3, "r", at, at, good), (4, "r", at, at, good), (5, None, at, at, good), (1, "r", at, at, None)],
               [(6, "r", at + timedelta(seconds=299), at, good), (7, "r", at + timedelta(seconds=300), at, good)]]
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    args = (Q.footprint_points(spark, sf0001), Q.catalog(spark, sf0001), RS.run_settings(spark, sf0001))
    schema = spark.createDataFrame([], "request_id long, run_id string, ts timestamp_ntz, received_at timestamp_ntz, body string").schema
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        S.serve_requests(file_stream(spark, source, schema), root, *args)
    assert _rows(S.served(spark, root), ["request_id", "outcome"]) == [
        (1, "ERROR"), (2, "ERROR"), (3, "MISS"), (4, "HIT"), (5, "HIT"), (6, "HIT"), (7, "MISS")]
    assert _rows(S.stored(spark, root), ["key", "written_at"]) == [(f"Q1:{zone}:conf=0.0", at), (f"Q1:{zone}:conf=0.0", at + timedelta(seconds=300))]

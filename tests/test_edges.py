"""Inputs at the edges: tables stored as folders, unknown runs, odd bodies and ids."""

from __future__ import annotations

import csv
import glob
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonalytics.functions.columns import from_micros, single_json, to_micros
from zonalytics.functions.requests import decode_request_bodies
from zonalytics.operators import zonal as Z
from zonalytics.operators.expiry import period_starts
from zonalytics.operators.requests import ANSWER_COLUMNS, with_keys
from zonalytics.plans import logs, posts, requests, results, streams, zonal
from zonalytics.sources.footprints import read_footprints_csv, write_footprints_csv
from zonalytics.sources.logs import read_log_csv, write_log_csv
from zonalytics.sources.zones import DEFAULT_ZONES


def copy_tables(spark, source: str, target: str, names, files: int = 3, change=None) -> str:
    for name in names:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table = change(name, table) if change else table
        table.repartition(files).write.parquet(f"{target}/{name}.parquet")
    return target


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    folder = copy_tables(spark, sf0001, str(tmp_path / "tables"), ["metric_posts", "request_log", "experiments"])
    assert streams.ingest_metric_posts(spark, folder).count() == streams.ingest_metric_posts(spark, sf0001).count() > 0


def test_runs_with_only_invalid_or_unknown_input_stay(spark, sf0001, tmp_path):
    def change(name, table):
        if name != "requests":
            return table
        odd = table.limit(2).withColumn("run_id", F.lit("only-bad")).withColumn("body", F.lit("{"))
        valid = table.where(F.col("body") == '{"tipo": "Q3", "zona_id": "Z7"}').limit(1)
        return table.union(odd.withColumn("request_id", F.col("request_id") + 10**9)).union(
            valid.withColumn("run_id", F.lit("unknown")).withColumn("request_id", F.lit(10**10)))

    names = ["requests", "request_log", "metric_posts", "zones", "experiments", "footprints"]
    folder = copy_tables(spark, sf0001, str(tmp_path / "tables"), names, change=change)
    found = {r["run_id"]: r for r in posts.log_reconciliation(spark, folder).collect()}
    assert found["only-bad"]["valid_requests"] == 0 and found["unknown"]["valid_requests"] == 1
    keys = {r["run_id"]: r["request_keys"] for r in posts.distinct_keys_approx(spark, folder).collect()}
    assert keys["only-bad"] == 0 and keys["unknown"] == 1
    assert results.cache_aside_replay(spark, folder).where("run_id = 'unknown'").count() == 1


def test_only_whole_json_objects_and_plain_numbers_pass(spark):
    bodies = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, 2', "", "{"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r[0] for r in df.where(single_json(F.col("body")).isNotNull()).orderBy("i").collect()] == [0, 1]
    texts = ["0.35", "NaN", "0.5d", "Infinity", " 1e-1 ", "high"]
    df = spark.createDataFrame([(i, f'{{"params": {{"confidence_min": "{t}"}}}}') for i, t in enumerate(texts)], "i int, body string")
    found = decode_request_bodies(df).orderBy("i").select("_p.confidence_min").collect()
    assert [r[0] for r in found] == [0.35, None, None, None, 0.1, None]


def test_lifetimes_must_be_positive_and_may_be_fractions(spark):
    times = [datetime(2026, 3, 2, 0, 0, 0, us) for us in (0, 300_000, 600_000)]
    events = spark.createDataFrame([("k", t) for t in times], "key string, ts timestamp_ntz")
    with pytest.raises(ValueError):
        period_starts(events, ["key"], "ts", [0])
    assert period_starts(events, ["key"], "ts", [0.5]).select("_p0").distinct().count() == 2


def test_csv_logs_keep_run_ids_and_standard_quotes(spark, tmp_path):
    row = (datetime(2026, 3, 2), "007", "HIT", 'a "quoted", key', 1.5, "cache")
    log = spark.createDataFrame([row], "ts timestamp_ntz, run_id string, outcome string, key string, latency_ms double, source string")
    write_log_csv(log, str(tmp_path / "log"))
    assert tuple(read_log_csv(spark, str(tmp_path / "log")).first()) == row
    with open(glob.glob(f"{tmp_path}/log/*/*.csv")[0], newline="") as file:
        assert list(csv.reader(file))[1][2] == row[3]


def test_density_pairs_of_a_large_catalog(spark):
    zones = spark.createDataFrame(
        [(f"Z{i}", "n", 0.0, 1.0, float(i), i + 0.5, 1.0) for i in range(70)],
        "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double")
    points = spark.createDataFrame([(0.5, 3.2, 10.0, 0.9)], "latitude double, longitude double, area_in_meters double, confidence double")
    found = Z.all_pairs_density(points, zones)
    assert found.count() == 4900 and found.where("zone_a > 0").count() == 70


def test_report_defaults_and_requested_size(spark, sf0001):
    assert [r[0] for r in zonal.zone_report(spark, sf0001).select("confidence_min").distinct().collect()] == [0.0]
    assert requests.generate_requests(spark, sf0001, n=17).count() == 17


def test_times_do_not_depend_on_the_session_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks in New York skip this hour.
        times = [datetime(2026, 3, 8, 2, 30, 10, 5), datetime(1969, 12, 30, 1, 2, 3, 999_999)]
        rows = [(t, "r", "HIT", "k", 1.5, "cache") for t in times]
        log = spark.createDataFrame(rows, "ts timestamp_ntz, run_id string, outcome string, key string, latency_ms double, source string")
        micros = log.select(to_micros("ts").alias("n"))
        assert [r["n"] for r in micros.collect()] == [(t - datetime(1970, 1, 1)) // timedelta(microseconds=1) for t in times]
        assert {r[0] for r in micros.select(from_micros("n")).collect()} == set(times)
        write_log_csv(log, str(tmp_path / "log"))
        assert {r["ts"] for r in read_log_csv(spark, str(tmp_path / "log")).collect()} == set(times)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_footprint_export_keeps_rows_whatever_the_polygon_text_and_column_order(spark, tmp_path):
    text = 'POLYGON ((1 2, 3 4))\n"quoted", \\ and\r\nmore'
    rows = [(text, 0.1 + 0.2, -33.5, None, float("nan")), (None, 1.0, 1e-7, 2.0, 0.5), ("\\", 1.0, 1e-7, 2.0, 0.5)]
    table = spark.createDataFrame(rows, "geometry string, confidence double, latitude double, longitude double, area_in_meters double")
    write_footprints_csv(table, str(tmp_path / "export"))
    got = sorted(tuple(r) for r in read_footprints_csv(spark, str(tmp_path / "export")).collect())
    assert got == [(-33.5, None, None, 0.1 + 0.2), (1e-7, 2.0, 0.5, 1.0), (1e-7, 2.0, 0.5, 1.0)]
    write_footprints_csv(table.drop("latitude"), str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="latitude"):
        read_footprints_csv(spark, str(tmp_path / "narrow"))


def test_appended_events_follow_the_log_and_keep_their_text(spark, sf0001, tmp_path):
    # The event texts are made up for the test.
    key = ' Q3:Z7 "x",\n\\ end '

    def change(name, table):
        post = table.limit(1).withColumn("run_id", F.lit("007"))
        body = F.to_json(F.struct(F.lit("HIT").alias("evento"), F.lit(key).alias("key"), F.lit("").alias("fuente")))
        return table.union(post.withColumn("body", body)) if name == "metric_posts" else table

    folder = copy_tables(spark, sf0001, str(tmp_path / "tables"), ["metric_posts", "request_log"], change=change)
    table = posts.append_log_csv(spark, folder)
    added = posts.decode_posts(posts.post_table(spark, folder))
    assert table.count() == spark.read.parquet(f"{sf0001}/request_log.parquet").count() + added.count()
    new = table.where("run_id = '007'").first()
    assert (new["key"], new["outcome"], new["source"], new["latency_ms"]) == (key, "HIT", None, None)
    assert new["ts"] == added.where("run_id = '007'").first()["ts"]


def test_built_in_zones_need_no_catalog(spark, sf0001):
    points = spark.read.parquet(f"{sf0001}/footprints.parquet").where("confidence >= 0 AND NOT isnan(confidence)")
    counts = {r["zone_id"]: r["count"] for r in zonal.default_zone_report(spark, sf0001).collect()}
    assert len(counts) == 5
    for zone, _, south, north, west, east, _ in DEFAULT_ZONES:
        inside = F.col("latitude").between(south, north) & F.col("longitude").between(west, east)
        assert counts[zone] == points.where(inside).count()


def test_hit_rates_at_repeated_lifetimes_count_once(spark, sf0001):
    rates = {tuple(r) for r in results.hit_rate_by_ttl(spark, sf0001, [60, 60, 300]).collect()}
    curve = {tuple(r) for r in results.ttl_hit_curve(spark, sf0001, [60, 300]).drop("periods").collect()}
    assert rates == curve and rates


def test_windows_of_a_stream_equal_the_batch_result(spark, sf0001):
    columns = ["run_id", "window_start", "events", "hits", "hit_rate", "p95"]
    batch = logs.per_minute_metrics(spark, sf0001).withColumnRenamed("minute", "window_start")
    want = {tuple(r)[:4]: tuple(r)[4:] for r in batch.select(*columns).collect()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in streams.stream_hit_rate_windows(spark, sf0001).select(*columns).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], nan_ok=True) for k in want if want[k][1] is not None)


def test_a_stream_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "job")
    log = spark.read.parquet(f"{sf0001}/request_log.parquet")
    noon = F.lit("2026-03-07 12:00:00").cast("timestamp_ntz")
    log.where(F.col("ts") < noon).write.parquet(f"{folder}/request_log.parquet")
    first = streams.stream_hit_rate_windows(spark, folder, root=root).agg(F.sum("events")).first()[0]
    log.where(F.col("ts") >= noon).write.mode("append").parquet(f"{folder}/request_log.parquet")
    whole = streams.stream_hit_rate_windows(spark, folder, root=root)
    assert first < log.count() == whole.agg(F.sum("events")).first()[0]
    assert whole.count() == whole.select("run_id", "window_start").distinct().count()


def test_wrong_replies_match_a_plain_loop(spark, sf0001, tmp_path):
    def change(name, table):
        # Few zones and bins, so that requests share short keys with different questions.
        pair = F.format_string('{"tipo": "Q4", "zona_id": "Z7", "zona_id_b": "Z%d"}', F.col("request_id") % 4 + 1)
        bins = F.format_string('{"tipo": "Q5", "zona_id": "Z7", "params": {"bins": %d}}', F.col("request_id") % 3 + 3)
        body = F.when(F.col("request_id") % 5 == 0, pair).when(F.col("request_id") % 5 == 1, bins).otherwise(F.col("body"))
        soon = from_micros(F.pmod(to_micros("ts"), F.lit(3_600_000_000)))
        return table.withColumns({"body": body, "ts": soon}) if name == "requests" else table

    folder = copy_tables(spark, sf0001, str(tmp_path / "tables"), ["requests", "experiments", "footprints", "zones"], change=change)
    answers = {r["request_id"]: str([r[c] for c in ANSWER_COLUMNS]) for r in requests.answer_request_table(spark, folder).collect()}
    life = {r["run_id"]: r["ttl_s"] for r in results.run_settings(spark, folder).collect()}
    store, want = {}, {}
    rows = with_keys(requests.valid_requests(spark, folder)).select("ts", "request_id", "run_id", "query_type", "ref_key").collect()
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        counts = want.setdefault((r["run_id"], r["query_type"]), [0, 0, 0])
        counts[0] += 1
        place = (r["run_id"], r["ref_key"])
        stored_at, answer = store.get(place, (None, None))
        if stored_at is None or (r["ts"] - stored_at).total_seconds() >= life.get(r["run_id"], 300):
            store[place] = (r["ts"], answers[r["request_id"]])
        else:
            counts[1] += 1
            counts[2] += answer != answers[r["request_id"]]
    got = results.wrong_reply_replay(spark, folder).collect()
    assert {(r["run_id"], r["query_type"]): [r["requests"], r["hits"], r["wrong_hits"]] for r in got} == want
    assert sum(w for _, _, w in want.values()) > 0
    assert all(r["wrong_share"] == r["wrong_hits"] / r["requests"] for r in got)

"""Ready-made streaming jobs: each reads one table of a data folder as a stream, runs
it to the end of the available input and returns the job's final result. ``root`` is the
folder for a job's checkpoint and outputs; a call with the same root continues a stopped
job, and takes in what has arrived since. By default a call starts afresh in a new folder
under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalytics.plans.logs import REPORT_COLUMNS, evictions
from zonalytics.plans.results import run_settings
from zonalytics.plans.zonal import catalog, footprint_points
from zonalytics.session import work_path
from zonalytics.streaming import logs as L
from zonalytics.streaming import serve as S
from zonalytics.streaming.micro import table_stream

REPORT_SCHEMA = ("run_id string, total long, hits long, misses long, hit_rate double, throughput double, p50 double, "
                 "p95 double, eviction_rate double, t_cache double, t_db double, cache_efficiency double, _batch int")


def ingest_metric_posts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "ingest")
    L.ingest_posts(table_stream(spark, data_dir, "metric_posts"), root)
    return L.ingested(spark, root)[0]


def stream_log_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "log_report")
    L.log_report(table_stream(spark, data_dir, "request_log"), root, evictions(spark, data_dir))
    return L.current_report(spark, root, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def stream_window_metrics(spark: SparkSession, data_dir: str, lateness_s: float = 600, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "window_metrics")
    L.window_metrics(table_stream(spark, data_dir, "request_log"), root, lateness_s)
    return L.window_result(spark, root)


def stream_hit_rate_windows(spark: SparkSession, data_dir: str, lateness_s: float = 600, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "hit_rate_windows")
    L.hit_rate_windows(table_stream(spark, data_dir, "request_log"), root, lateness_s)
    return L.hit_rate_result(spark, root)


def stream_top_keys(spark: SparkSession, data_dir: str, lateness_s: float = 600, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "top_keys")
    L.top_keys(table_stream(spark, data_dir, "request_log"), root, lateness_s)
    return L.top_keys_result(spark, root)


def stream_ttl_dedup(spark: SparkSession, data_dir: str, ttl_s: int = 300, lateness_s: float = 600, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "ttl_stream")
    L.ttl_periods(table_stream(spark, data_dir, "request_log"), root, ttl_s, lateness_s)
    return L.ttl_periods_result(spark, root, ttl_s)


def serve_request_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_path(spark, "serve")
    S.serve_requests(table_stream(spark, data_dir, "requests"), root, footprint_points(spark, data_dir),
                     catalog(spark, data_dir), run_settings(spark, data_dir))
    return S.served(spark, root)

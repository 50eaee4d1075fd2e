"""Load tests on paper: made traffic, answered through a store, for each planned setting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.columns import from_micros
from zonalytics.operators.metrics import HIT, MISS
from zonalytics.operators.sampling import generate_requests
from zonalytics.plans.results import write_replay
from zonalytics.plans.zonal import catalog, footprint_points
from zonalytics.session import work_path
from zonalytics.sources.tables import read_table

#: Time between two requests of the load client.
PACE_US = 120_000
REPORT = "distribution string, ttl_s int, requests long, keys long, hits long, misses long, hit_rate double"


def run_scenarios(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """The hit rate to expect from each planned pair of traffic distribution and result lifetime.

    Each scenario sends ``n`` requests, 0.12 s apart, to a store that starts empty and has no memory
    cap. Scenarios of one distribution share their traffic, so only the lifetime tells them apart.
    The traffic, the answers that the misses store, a request log and the report are written to the
    work folder; ``run_id`` there reads like zipf-300.
    """
    out = work_path(spark, "scenarios")
    zones, planned = catalog(spark, data_dir), read_table(spark, data_dir, "experiments", ("distribution", "ttl_s"))
    # A row per setting that someone planned by hand: few, however much traffic they get.
    settings = sorted(tuple(row) for row in planned.select("distribution", F.col("ttl_s").cast("int")).distinct().collect())
    if not settings:
        return spark.createDataFrame([], REPORT)
    traffic = [generate_requests(spark, n, zones, name, seed=seed).withColumn("distribution", F.lit(name))
               for name in sorted({name for name, _ in settings})]
    reduce(DataFrame.unionByName, traffic).write.parquet(f"{out}/requests")
    runs = spark.createDataFrame(
        [(f"{name}-{ttl}", number, name, ttl) for number, (name, ttl) in enumerate(settings)],
        "run_id string, number long, distribution string, ttl_s int")
    sent = spark.read.parquet(f"{out}/requests").join(F.broadcast(runs.drop("ttl_s")), "distribution").select(
        (F.col("number") * n + F.col("request_id")).alias("request_id"), "run_id",
        from_micros(F.col("request_id") * PACE_US).alias("ts"), "query_type", "zone_id", "zone_id_b", "confidence_min", "bins",
        F.col("confidence_min").cast("string").alias("conf_text"), F.lit(None).cast("string").alias("error"))
    labels = write_replay(sent, runs.select("run_id", "ttl_s"), footprint_points(spark, data_dir), zones, out)
    count = labels.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("key").alias("keys"),
        F.count_if(F.col("outcome") == HIT).alias("hits"), F.count_if(F.col("outcome") == MISS).alias("misses"))
    report = runs.join(count, "run_id").select(
        "distribution", "ttl_s", "requests", "keys", "hits", "misses", (F.col("hits") / F.col("requests")).alias("hit_rate"))
    report.coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")

"""Zonal analytics over building footprints and cache-experiment request logs, on Spark.

Every public function takes and returns DataFrames (or a SparkSession and a folder of
Parquet tables for the ready-made jobs in ``zonalytics.plans``), so the whole library
runs as ordinary Spark SQL plans that Catalyst can optimise and distribute.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]

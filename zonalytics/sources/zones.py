"""The zone catalog: validation of caller-supplied boxes and the service's default zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ZONE_COLUMNS = ["zone_id", "name", "lat_min", "lat_max", "lon_min", "lon_max", "area_km2"]

# The five Santiago boxes the original service answers for, with their declared areas in
# km2 (id, name, lat_min, lat_max, lon_min, lon_max, area_km2).
DEFAULT_ZONES = [
    ("Z1", "Providencia", -33.445, -33.420, -70.640, -70.600, 5.8),
    ("Z2", "Las Condes", -33.420, -33.390, -70.600, -70.550, 11.2),
    ("Z3", "Maipú", -33.530, -33.490, -70.790, -70.740, 18.5),
    ("Z4", "Santiago Centro", -33.460, -33.430, -70.670, -70.630, 8.4),
    ("Z5", "Pudahuel", -33.470, -33.430, -70.810, -70.760, 14.1),
]

# A missing declared area counts as one square kilometre.
DEFAULT_AREA_KM2 = 1.0

ZONE_SCHEMA = (
    "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double"
)


def default_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_ZONES, ZONE_SCHEMA)


def _finite(c):
    return c.isNotNull() & ~F.isnan(c)


def split_zone_catalog(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw zone rows into (valid catalog, rejected zones with a reason).

    A zone is kept when its id is non-null and unique, its four bounds are numbers with
    min <= max, and its declared area is null or positive. The first failing reason of
    duplicate_zone, bad_bounds, bad_area labels a rejected zone. Every input row lands in
    exactly one output.
    """
    z = zones.select(*[F.col(c) for c in ZONE_COLUMNS])
    per_id = Window.partitionBy("zone_id")
    bounds_ok = (
        _finite(F.col("lat_min")) & _finite(F.col("lat_max")) & _finite(F.col("lon_min")) & _finite(F.col("lon_max"))
        & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    )
    area_ok = F.col("area_km2").isNull() | (_finite(F.col("area_km2")) & (F.col("area_km2") > 0))
    labelled = z.withColumn(
        "reason",
        F.when(F.col("zone_id").isNull() | (F.count(F.lit(1)).over(per_id) > 1), F.lit("duplicate_zone"))
        .when(~bounds_ok, F.lit("bad_bounds"))
        .when(~area_ok, F.lit("bad_area")),
    )
    valid = labelled.where(F.col("reason").isNull()).select(
        *ZONE_COLUMNS[:-1], F.coalesce(F.col("area_km2"), F.lit(DEFAULT_AREA_KM2)).alias("area_km2")
    )
    rejected = labelled.where(F.col("reason").isNotNull()).select("zone_id", "reason")
    return valid, rejected


def zone_catalog(zones: DataFrame) -> DataFrame:
    """The valid zones of a raw zone table (see split_zone_catalog)."""
    return split_zone_catalog(zones)[0]

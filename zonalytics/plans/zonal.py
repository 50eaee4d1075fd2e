"""Ready-made zonal jobs over a folder of Parquet tables (footprints and zones).

Each job takes a SparkSession and the folder holding ``footprints.parquet`` and
``zones.parquet`` and returns a DataFrame. Zones always pass through the catalog check
first, so a malformed box can never reach a query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.functions.dimension import localize_if_small
from zonalytics.operators.areas import dense_areas
from zonalytics.operators.boxes import box_area_stats
from zonalytics.operators import spatial, zonal
from zonalytics.session import work_path
from zonalytics.sources.footprints import POINT_COLUMNS, read_footprints_csv, select_points, write_footprints_csv
from zonalytics.sources.tables import read_table
from zonalytics.sources.zones import default_zones, split_zone_catalog, zone_catalog


def footprint_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four point columns of the footprint table, found by name."""
    return select_points(read_table(spark, data_dir, "footprints", POINT_COLUMNS))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated zone catalog of the folder, held locally when it is small."""
    return localize_if_small(zone_catalog(read_table(spark, data_dir, "zones")))


def build_zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the zone table, write the kept zones and the rejected ones with a reason,
    and return the kept zones as written."""
    valid, rejected = split_zone_catalog(read_table(spark, data_dir, "zones"))
    out = work_path(spark, "zone_catalog")
    valid.coalesce(1).write.parquet(f"{out}/zones")
    rejected.coalesce(1).write.parquet(f"{out}/rejected_zones")
    return spark.read.parquet(f"{out}/zones")


def load_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the working set: footprints inside any catalog zone, NaN stored as NULL.

    The zone boxes become a literal predicate that prunes the Parquet scan, so only
    row groups that can hold a zone's point are read.
    """
    points = spatial.filter_any_zone(footprint_points(spark, data_dir), catalog(spark, data_dir))
    out = work_path(spark, "working_set")
    points.write.parquet(out)
    return spark.read.parquet(out)


def filter_bbox(spark: SparkSession, data_dir: str, lat_min: float = -33.52, lat_max: float = -33.44,
                lon_min: float = -70.88, lon_max: float = -70.80) -> DataFrame:
    return spatial.filter_bbox(footprint_points(spark, data_dir), lat_min, lat_max, lon_min, lon_max)


def building_surroundings(spark: SparkSession, data_dir: str, t: float = 0.0,
                          distances: Sequence[float] = (0.002, 0.01, 0.05)) -> DataFrame:
    """How densely built each place is: the footprints around every building, without any zones.

    One row per distinct place and distance in degrees, with the count and areas of the
    footprints in the closed box that reaches that far in each direction, its own included.
    """
    on_earth = footprint_points(spark, data_dir).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    reach = F.explode(F.array(*[F.lit(float(r)) for r in sorted(set(distances))])).alias("distance")
    lat, lon, r = F.col("latitude"), F.col("longitude"), F.col("distance")
    boxes = on_earth.select(lat, lon).distinct().select("*", reach).select(
        "*", (lat - r).alias("lat_min"), (lat + r).alias("lat_max"), (lon - r).alias("lon_min"), (lon + r).alias("lon_max"))
    return box_area_stats(on_earth, boxes, t).select("latitude", "longitude", "distance", "count", "avg_area", "total_area")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.assign_zones(footprint_points(spark, data_dir), catalog(spark, data_dir))


def zone_count(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return zonal.zone_count(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


def zone_area_stats(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return zonal.zone_area_stats(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


def zone_density(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return zonal.zone_density(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


# Zone pairs compared by default: neighbours, a zone with itself, a repeated pair and
# ids that name no zone (which give no row).
DEFAULT_PAIRS = [("Z1", "Z2"), ("Z2", "Z1"), ("Z7", "Z8"), ("Z7", "Z7"), ("Z19", "Z20"), ("Z1", "Z2"),
                 ("Z3", "Z99"), ("z4", "Z4")]


def compare_density(spark: SparkSession, data_dir: str, t: float = 0.0,
                    pairs: Sequence[tuple[str, str]] = tuple(DEFAULT_PAIRS)) -> DataFrame:
    p = spark.createDataFrame(list(pairs), "zone_id_a string, zone_id_b string")
    return zonal.compare_density(footprint_points(spark, data_dir), catalog(spark, data_dir), p, t)


def all_pairs_density(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return zonal.all_pairs_density(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


def confidence_histogram(spark: SparkSession, data_dir: str, t: float = 0.0, bins: int = 5) -> DataFrame:
    return zonal.confidence_histogram(footprint_points(spark, data_dir), catalog(spark, data_dir), t, bins)


# Default explicit edges: uneven buckets that also catch scores above 1.
DEFAULT_EDGES = [0.0, 0.25, 0.5, 0.6, 0.75, 0.9, 1.0, 2.0]


def confidence_histogram_edges(spark: SparkSession, data_dir: str, t: float = 0.0,
                               edges: Sequence[float] = tuple(DEFAULT_EDGES)) -> DataFrame:
    return zonal.confidence_histogram_edges(footprint_points(spark, data_dir), catalog(spark, data_dir), edges, t)


def zone_report(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.0,)) -> DataFrame:
    return zonal.zone_report(footprint_points(spark, data_dir), catalog(spark, data_dir), thresholds)


def default_zone_report(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    """The zonal answers for the five built-in zones, for callers without a zone catalog."""
    report = zonal.zone_report(footprint_points(spark, data_dir), default_zones(spark), [t])
    return report.select("zone_id", "count", "avg_area", "total_area", "density", "distribution")


def zone_density_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the confidence threshold changes the order of the zones."""
    return zonal.zone_density_by_band(footprint_points(spark, data_dir), catalog(spark, data_dir))


def import_footprint_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the footprints as gzip CSV, then convert the export into a typed table.

    Later jobs read the table, which can be split and pruned, and not the CSV.
    """
    export, out = work_path(spark, "footprint_csv"), work_path(spark, "footprints")
    write_footprints_csv(read_table(spark, data_dir, "footprints", POINT_COLUMNS), export)
    read_footprints_csv(spark, export).write.parquet(out)
    return spark.read.parquet(out)


def density_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonal.density_threshold_curve(footprint_points(spark, data_dir), catalog(spark, data_dir))


def zone_density_ranking(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    return zonal.zone_density_ranking(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonal.zone_overlaps(catalog(spark, data_dir), footprint_points(spark, data_dir))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonal.zone_coverage(footprint_points(spark, data_dir), catalog(spark, data_dir))


def propose_zones(spark: SparkSession, data_dir: str, t: float = 0.0) -> DataFrame:
    """Built-up areas that no zone covers, each with a box, as candidates for new zones."""
    return dense_areas(footprint_points(spark, data_dir), catalog(spark, data_dir), t)


def footprint_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return zonal.footprint_quality_profile(read_table(spark, data_dir, "footprints", POINT_COLUMNS))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent second implementation.

CATALOG_CTE = """
cat AS (
    SELECT zone_id, name, lat_min, lat_max, lon_min, lon_max, coalesce(area_km2, 1.0) AS area_km2
    FROM zones z
    WHERE zone_id IS NOT NULL
      AND (SELECT count(*) FROM zones z2 WHERE z2.zone_id = z.zone_id) = 1
      AND lat_min IS NOT NULL AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL
      AND NOT isnan(lat_min) AND NOT isnan(lat_max) AND NOT isnan(lon_min) AND NOT isnan(lon_max)
      AND lat_min <= lat_max AND lon_min <= lon_max
      AND (area_km2 IS NULL OR (NOT isnan(area_km2) AND area_km2 > 0))
),
pts AS (
    SELECT CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
           CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area_in_meters,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence
    FROM footprints
),
pairs AS (
    SELECT cat.zone_id, cat.area_km2, pts.*
    FROM pts JOIN cat ON pts.latitude BETWEEN cat.lat_min AND cat.lat_max
                     AND pts.longitude BETWEEN cat.lon_min AND cat.lon_max
)"""

ZONE_COUNT_SQL = f"""
WITH {CATALOG_CTE}
SELECT cat.zone_id, CAST(count(p.zone_id) AS BIGINT) AS count
FROM cat LEFT JOIN pairs p ON p.zone_id = cat.zone_id AND p.confidence >= 0.0
GROUP BY cat.zone_id
"""

ZONE_AREA_STATS_SQL = f"""
WITH {CATALOG_CTE}
SELECT cat.zone_id, CAST(count(p.zone_id) AS BIGINT) AS n,
       CASE WHEN count(p.zone_id) = 0 THEN 0.0 ELSE avg(p.area_in_meters) END AS avg_area,
       coalesce(sum(p.area_in_meters), 0.0) AS total_area
FROM cat LEFT JOIN pairs p ON p.zone_id = cat.zone_id AND p.confidence >= 0.0
GROUP BY cat.zone_id
"""

ZONE_DENSITY_SQL = f"""
WITH {CATALOG_CTE}
SELECT cat.zone_id, CAST(count(p.zone_id) AS BIGINT) AS count, cat.area_km2,
       count(p.zone_id) / cat.area_km2 AS density
FROM cat LEFT JOIN pairs p ON p.zone_id = cat.zone_id AND p.confidence >= 0.0
GROUP BY cat.zone_id, cat.area_km2
"""

ZONE_DENSITY_RANKING_SQL = f"""
WITH {CATALOG_CTE},
d AS (
    SELECT cat.zone_id, count(p.zone_id) / cat.area_km2 AS density
    FROM cat LEFT JOIN pairs p ON p.zone_id = cat.zone_id AND p.confidence >= 0.0
    GROUP BY cat.zone_id, cat.area_km2
)
SELECT zone_id, density, CAST(rank() OVER (ORDER BY density DESC) AS INTEGER) AS rank FROM d
"""

ALL_PAIRS_DENSITY_SQL = f"""
WITH {CATALOG_CTE},
d AS (
    SELECT cat.zone_id, count(p.zone_id) / cat.area_km2 AS density
    FROM cat LEFT JOIN pairs p ON p.zone_id = cat.zone_id AND p.confidence >= 0.0
    GROUP BY cat.zone_id, cat.area_km2
)
SELECT a.zone_id AS zone_id_a, b.zone_id AS zone_id_b, a.density AS zone_a, b.density AS zone_b,
       CASE WHEN a.density > b.density THEN a.zone_id ELSE b.zone_id END AS winner
FROM d a, d b
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {CATALOG_CTE},
grid AS (
    SELECT cat.zone_id, b.bucket, b.bucket * (1.0::DOUBLE / 5) AS lo,
           CASE WHEN b.bucket = 4 THEN 1.0::DOUBLE ELSE (b.bucket + 1) * (1.0::DOUBLE / 5) END AS hi
    FROM cat, (SELECT range::INTEGER AS bucket FROM range(5)) b
)
SELECT g.zone_id, g.bucket, g.lo AS min, g.hi AS max,
       CAST(count(p.zone_id) AS BIGINT) AS count
FROM grid g LEFT JOIN pairs p
  ON p.zone_id = g.zone_id AND p.confidence >= 0.0
 AND p.confidence >= g.lo AND (p.confidence < g.hi OR (g.bucket = 4 AND p.confidence = 1.0))
GROUP BY g.zone_id, g.bucket, g.lo, g.hi
"""

DENSITY_THRESHOLD_CURVE_SQL = f"""
WITH {CATALOG_CTE},
th AS (SELECT zone_id, area_km2, k / 100.0 AS t FROM cat, (SELECT range::DOUBLE AS k FROM range(91)))
SELECT th.zone_id, th.t AS confidence_min, CAST(count(p.zone_id) AS BIGINT) AS count,
       count(p.zone_id) / th.area_km2 AS density
FROM th LEFT JOIN pairs p ON p.zone_id = th.zone_id AND p.confidence >= th.t
GROUP BY th.zone_id, th.t, th.area_km2
"""

ZONE_COVERAGE_SQL = f"""
WITH {CATALOG_CTE},
per_row AS (
    SELECT p.latitude IS NOT NULL AND p.longitude IS NOT NULL AS has_point,
           (SELECT count(*) FROM cat WHERE p.latitude BETWEEN lat_min AND lat_max
                                       AND p.longitude BETWEEN lon_min AND lon_max) AS zones,
           EXISTS (SELECT 1 FROM cat WHERE p.latitude BETWEEN lat_min AND lat_max
                                       AND p.longitude BETWEEN lon_min AND lon_max
                                       AND (p.latitude IN (lat_min, lat_max) OR p.longitude IN (lon_min, lon_max)))
               AS on_edge
    FROM pts p
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE has_point) AS BIGINT) AS with_point,
       CAST(count(*) FILTER (WHERE has_point AND zones = 0) AS BIGINT) AS in_no_zone,
       CAST(count(*) FILTER (WHERE has_point AND zones = 1) AS BIGINT) AS in_one_zone,
       CAST(count(*) FILTER (WHERE has_point AND zones > 1) AS BIGINT) AS in_several_zones,
       CAST(count(*) FILTER (WHERE on_edge) AS BIGINT) AS on_edge
FROM per_row
"""

FILTER_BBOX_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM pts
WHERE latitude BETWEEN -33.52 AND -33.44 AND longitude BETWEEN -70.88 AND -70.80
"""

ASSIGN_ZONES_SQL = f"""
WITH {CATALOG_CTE}
SELECT zone_id, latitude, longitude, area_in_meters, confidence FROM pairs
"""

LOAD_FOOTPRINTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM pts p
WHERE EXISTS (SELECT 1 FROM cat WHERE p.latitude BETWEEN lat_min AND lat_max
                                  AND p.longitude BETWEEN lon_min AND lon_max)
"""

BUILD_ZONE_CATALOG_SQL = f"""
WITH {CATALOG_CTE}
SELECT * FROM cat
"""

FOOTPRINT_QUALITY_PROFILE_SQL = """
WITH d AS (SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM footprints)) AS distinct_rows
           FROM footprints),
cols AS (
    SELECT 'latitude' AS col, latitude AS v,
           latitude < -90 OR latitude > 90 AS oor FROM footprints
    UNION ALL SELECT 'longitude', longitude, longitude < -180 OR longitude > 180 FROM footprints
    UNION ALL SELECT 'area_in_meters', area_in_meters, area_in_meters <= 0 FROM footprints
    UNION ALL SELECT 'confidence', confidence, confidence < 0 OR confidence > 1 FROM footprints
)
SELECT col AS "column", CAST(any_value(d.rows) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS nans,
       CAST(count(*) FILTER (WHERE NOT isnan(v) AND oor) AS BIGINT) AS out_of_range,
       min(v) FILTER (WHERE NOT isnan(v)) AS minimum, max(v) FILTER (WHERE NOT isnan(v)) AS maximum,
       CAST(any_value(d.rows - d.distinct_rows) AS BIGINT) AS repeated_rows
FROM cols, d
GROUP BY col
"""

ZONE_DENSITY_BY_BAND_SQL = f"""
WITH {CATALOG_CTE},
grid AS (SELECT zone_id, area_km2, b::INT AS band, b::DOUBLE / 10 AS lo, (b + 1)::DOUBLE / 10 AS hi
         FROM cat, range(10) r(b)),
counted AS (
    SELECT g.zone_id, g.area_km2, g.band, g.lo, g.hi,
           count(*) FILTER (WHERE p.confidence < g.hi OR (g.band = 9 AND p.confidence = 1.0)) AS n,
           count(p.confidence) AS n_from
    FROM grid g LEFT JOIN pairs p ON p.zone_id = g.zone_id AND p.confidence >= g.lo
    GROUP BY ALL
)
SELECT zone_id, band, lo AS conf_min, hi AS conf_max, n AS count, n / area_km2 AS density,
       n_from / area_km2 AS density_from,
       CAST(rank() OVER (PARTITION BY band ORDER BY n_from / area_km2 DESC) AS INT) AS rank
FROM counted
"""

IMPORT_FOOTPRINT_CSV_SQL = f"""
WITH {CATALOG_CTE}
SELECT latitude, longitude, area_in_meters, confidence FROM pts
"""

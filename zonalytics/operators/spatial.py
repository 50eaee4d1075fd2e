"""Point-in-box operators over footprints and zones. Boxes are closed.

Small zone catalogs are turned into literal range predicates, which Spark pushes into the
Parquet scan (row groups outside every zone are skipped), and joined by broadcast. Large
catalogs are joined through grid cells: each zone is exploded to the cells its box covers
and each point falls in exactly one cell, so the join is an equi-join on the cell followed
by the exact box test, never a points x zones product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.sources.footprints import POINT_COLUMNS, clean_points

# Catalogs up to this size become literal predicates and a broadcast nested-loop join.
LITERAL_ZONE_LIMIT = 64
# Grid cell edge in degrees for large catalogs.
GRID_CELL_DEG = 0.01


def in_box(lat: Column, lon: Column, lat_min, lat_max, lon_min, lon_max) -> Column:
    """Closed-box test; NULL coordinates are never inside."""
    return (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max)


def filter_bbox(points: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Footprints whose point lies in one closed box; repeats kept, NaN turned into NULL."""
    box = in_box(F.col("latitude"), F.col("longitude"), F.lit(float(lat_min)), F.lit(float(lat_max)),
                 F.lit(float(lon_min)), F.lit(float(lon_max)))
    return clean_points(points.where(box)).select(*POINT_COLUMNS)


def _literal_boxes(zones: DataFrame):
    """The zone boxes as Python tuples when the catalog is small, else None."""
    if zones.limit(LITERAL_ZONE_LIMIT + 1).count() > LITERAL_ZONE_LIMIT:
        return None
    return [tuple(r) for r in zones.select("zone_id", "lat_min", "lat_max", "lon_min", "lon_max").collect()]


def any_zone_predicate(boxes) -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    pred = F.lit(False)
    for _, a, b, c, d in boxes:
        pred = pred | in_box(lat, lon, F.lit(a), F.lit(b), F.lit(c), F.lit(d))
    return pred


def _cells(zones: DataFrame, cell: float) -> DataFrame:
    return zones.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("lat_min") / cell), F.floor(F.col("lat_max") / cell))).alias("_clat"),
    ).select("*", F.explode(F.sequence(F.floor(F.col("lon_min") / cell), F.floor(F.col("lon_max") / cell))).alias("_clon"))


def filter_any_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Footprints inside at least one zone, each input row once (repeats kept)."""
    boxes = _literal_boxes(zones)
    if boxes is not None:
        return clean_points(points.where(any_zone_predicate(boxes))).select(*POINT_COLUMNS)
    cell = GRID_CELL_DEG
    keyed = points.withColumn("_rid", F.monotonically_increasing_id()).select(
        "*", F.floor(F.col("latitude") / cell).alias("_clat"), F.floor(F.col("longitude") / cell).alias("_clon"))
    z = _cells(zones, cell).select("_clat", "_clon", "lat_min", "lat_max", "lon_min", "lon_max")
    hit = keyed.join(z, ["_clat", "_clon"]).where(
        in_box(F.col("latitude"), F.col("longitude"), F.col("lat_min"), F.col("lat_max"), F.col("lon_min"), F.col("lon_max"))
    ).select("_rid").distinct()
    return clean_points(keyed.join(hit, "_rid", "left_semi")).select(*POINT_COLUMNS)


def assign_zones(points: DataFrame, zones: DataFrame, extra: tuple[str, ...] = (),
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (footprint, zone containing it); overlapping zones and repeats kept.

    ``extra`` names zone columns to carry along besides zone_id; ``carry`` names further
    footprint columns to keep. A small catalog is inlined: each row tests the literal
    boxes and explodes the ids of those that contain it, a narrow step with no join, so
    the zone predicate also prunes the Parquet scan. A large catalog goes through grid
    cells and an equi-join.
    """
    zcols = ["zone_id", *extra]
    boxes = _literal_boxes(zones)
    if boxes is not None:
        pts = clean_points(points.where(any_zone_predicate(boxes)))
        lat, lon = F.col("latitude"), F.col("longitude")
        zrows = zones.select(*zcols, "lat_min", "lat_max", "lon_min", "lon_max").collect()
        hits = F.array(*[
            F.when(in_box(lat, lon, F.lit(r["lat_min"]), F.lit(r["lat_max"]), F.lit(r["lon_min"]), F.lit(r["lon_max"])),
                   F.struct(*[F.lit(r[c]).alias(c) for c in zcols]))
            for r in zrows
        ])
        found = pts.select(*POINT_COLUMNS, *carry, F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_z"))
        return found.select(*[F.col(f"_z.{c}").alias(c) for c in zcols], *POINT_COLUMNS, *carry)
    cell = GRID_CELL_DEG
    pts = clean_points(points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())).select(
        *POINT_COLUMNS, *carry,
        F.floor(F.col("latitude") / cell).alias("_clat"), F.floor(F.col("longitude") / cell).alias("_clon"))
    z = _cells(zones, cell).select(*zcols, "_clat", "_clon", F.col("lat_min").alias("_a"), F.col("lat_max").alias("_b"),
                                   F.col("lon_min").alias("_c"), F.col("lon_max").alias("_d"))
    joined = pts.join(z, ["_clat", "_clon"])
    return joined.where(in_box(F.col("latitude"), F.col("longitude"), F.col("_a"), F.col("_b"), F.col("_c"),
                               F.col("_d"))).select(*zcols, *POINT_COLUMNS, *carry)

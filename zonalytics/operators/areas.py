"""Built-up areas outside all zones: dense cells of a 0.01-degree grid, joined where they share a side.

Footprints are reduced to one count per cell first. Areas are then found on the dense cells
alone: every cell takes the smallest label among its neighbours, whole groups of equal labels
follow, and labels lead on to the labels of their own cells, so long areas need few passes.
Each pass is two joins over the dense cells; nothing is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.columns import nan_to_null
from zonalytics.operators.spatial import GRID_CELL_DEG, _cells, _literal_boxes, any_zone_predicate, in_box
from zonalytics.session import work_path

CELLS_PER_DEGREE = 100
# Cells in a row of the grid around the globe, and some to spare.
ROW_CELLS = 1 << 17


def grid_index(degrees: Column) -> Column:
    """i with i/100 <= degrees < (i+1)/100, each edge being the double nearest to it."""
    i = F.floor(degrees * CELLS_PER_DEGREE)
    return (i + F.when(degrees < i / CELLS_PER_DEGREE, -1).when(degrees >= (i + 1) / CELLS_PER_DEGREE, 1).otherwise(0)).cast("long")


def outside_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of ``points`` with coordinates that lie in no closed box of ``zones``."""
    points = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    boxes = _literal_boxes(zones)
    if boxes is not None:
        return points.where(~any_zone_predicate(boxes))
    place = [F.floor(F.col(c) / GRID_CELL_DEG).alias(n) for c, n in (("latitude", "_clat"), ("longitude", "_clon"))]
    near = _cells(zones, GRID_CELL_DEG).groupBy("_clat", "_clon").agg(
        F.collect_set(F.struct("lat_min", "lat_max", "lon_min", "lon_max")).alias("_boxes"))
    inside = F.exists("_boxes", lambda b: in_box(F.col("latitude"), F.col("longitude"), b["lat_min"], b["lat_max"], b["lon_min"], b["lon_max"]))
    found = points.select("*", *place).join(near, ["_clat", "_clon"], "left").where(~F.coalesce(inside, F.lit(False)))
    return found.select(*points.columns)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_cells(cells: DataFrame) -> DataFrame:
    """Distinct grid cells (i, j) with ``area``: the same number for all cells linked by shared sides."""
    number = F.col("i") * ROW_CELLS + F.col("j")
    labels = _stored(cells.select("i", "j", number.alias("cell"), number.alias("area")), "areas")
    beside = F.explode(F.array(*[F.col("cell") + step for step in (1, -1, ROW_CELLS, -ROW_CELLS)]))
    before = None
    while True:
        # Labels only fall, so an unchanged sum means that none did.
        total = labels.agg(F.sum(F.col("area").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.select("i", "j", "area")
        before = total
        told = labels.select(beside.alias("cell"), F.col("area").alias("_told")).groupBy("cell").agg(F.min("_told").alias("_told"))
        lower = labels.join(told, "cell", "left").select("i", "j", "cell", F.col("area").alias("_old"), F.least("area", "_told").alias("area"))
        lower = _stored(lower, "areas")
        # Where a label leads: to that of its own cell, or to a lower one that any cell with the label was told.
        ahead = lower.select(F.explode(F.array("cell", "_old")).alias("area"), F.col("area").alias("_next")).groupBy("area").agg(F.min("_next").alias("_next"))
        labels = _stored(lower.join(ahead, "area").select("i", "j", "cell", F.col("_next").alias("area")), "areas")


def dense_areas(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Boxes around areas of dense cells outside all zones.

    Counts footprints at or above confidence ``t``, repeats included. A cell is dense if it
    holds at least twice the mean count of all cells that hold any.
    """
    passing = points.where((nan_to_null("confidence") >= F.lit(float(t))) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cells = outside_zones(passing, zones).groupBy(grid_index(F.col("latitude")).alias("i"), grid_index(F.col("longitude")).alias("j")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = _stored(cells, "cell-counts")
    all_cells = cells.agg(F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).first()
    dense = cells.where(F.col("count") * all_cells["cells"] >= 2 * all_cells["rows"])
    found = joined_cells(dense).join(dense, ["i", "j"]).groupBy("area").agg(
        *[f(c).alias(f"{c}_{n}") for c in ("i", "j") for n, f in (("min", F.min), ("max", F.max))],
        F.count(F.lit(1)).alias("cells"), F.sum("count").alias("count"))
    edges = [((F.col(f"{c}_{n}") + int(n == "max")) / CELLS_PER_DEGREE).alias(f"{name}_{n}")
             for c, name in (("i", "lat"), ("j", "lon")) for n in ("min", "max")]
    return found.select(*edges, "cells", "count")

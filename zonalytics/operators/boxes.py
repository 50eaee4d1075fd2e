"""Counts and areas of the footprints in very many boxes at once.

A grid with about equally many points in each cell is laid over the footprints. Cells that lie
wholly inside a box answer from their totals; only the cells on its edge look at their points.
There, points and boxes meet in groups of bounded size, so a crowded place or a place that very
many boxes cross is shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.operators.zonal import _avg_area, exact_area, passing
from zonalytics.session import work_path

BOX = ["lat_min", "lat_max", "lon_min", "lon_max"]
#: Rows, known areas, and the sum of these in three parts that fit 64 bits: thousands of square
#: kilometres, square metres below that, and 10^-10 square metres.
SUMS = ["rows", "areas", "large", "metres", "small"]
#: The grid aims at this many points a cell ...
CELL_POINTS = 50_000
#: ... with at most this many strips of latitude, and as many cells in each.
MOST_STRIPS = 128
#: Points, and boxes, that meet in one group.
GROUP_ROWS = 100_000
SAMPLE_POINTS = 100_000


class Grid:
    """Strips of latitude, each cut at its own longitudes; only the balance depends on the sample."""

    def __init__(self, sample: np.ndarray, side: int) -> None:
        parts = np.arange(1, side) / side
        self.side = side
        self.lats = np.quantile(sample[:, 0], parts) if len(sample) else np.full(side - 1, np.inf)
        strips = self.strip(sample[:, 0])
        inside = [sample[strips == strip, 1] for strip in range(side)]
        self.lons = np.array([np.quantile(lons, parts) if len(lons) else np.full(side - 1, np.inf) for lons in inside])

    def strip(self, lat: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lats, lat, "right")

    def place(self, strip: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """The place of a longitude among the cells of its strip."""
        return (self.lons[strip] <= lon[:, None]).sum(axis=1)

    def pieces(self, box: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums over the cells inside each box, and (row of the box, cell) for those on its edge.

        ``before`` holds, for each strip, the sums over its cells before each place.
        """
        inner = np.zeros((len(box), before.shape[2]), dtype=np.int64)
        good = np.flatnonzero((box[:, 0] <= box[:, 1]) & (box[:, 2] <= box[:, 3]))
        south, north = self.strip(box[good, 0]), self.strip(box[good, 1])
        at, step = _repeat(north - south + 1)
        row, strip = good[at], south[at] + step
        west, east = self.place(strip, box[row, 2]), self.place(strip, box[row, 3])
        whole = (strip > south[at]) & (strip < north[at])
        between = before[strip, np.maximum(east, west + 1)] - before[strip, west + 1]
        np.add.at(inner, row[whole], between[whole])
        at, step = _repeat(np.where(whole, 1 + (east > west), east - west + 1))
        place = np.where(whole[at] & (step == 1), east[at], west[at] + step)
        filled = before[strip[at], place + 1, 0] > before[strip[at], place, 0]
        return inner, row[at][filled], (strip[at] * self.side + place)[filled]


def _repeat(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as ``times`` says, and the number of the repeat."""
    at = np.repeat(np.arange(len(times)), times)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)


def sums_in_boxes(lat: np.ndarray, lon: np.ndarray, values: np.ndarray, box: np.ndarray) -> np.ndarray:
    """The values of the points in each closed box, added up.

    Blocks of 1, 2, 4, ... neighbours in latitude make up any range of latitudes. In each block
    the points lie in order of longitude, so two searches tell the sum of a range.
    """
    order, lons = np.argsort(lat), np.sort(lon)
    lat, values, rank = lat[order], values[order], np.searchsorted(lons, lon[order])
    first, last = np.searchsorted(lat, box[:, 0]), np.searchsorted(lat, box[:, 1], "right")
    west, east = np.searchsorted(lons, box[:, 2]), np.searchsorted(lons, box[:, 3], "right")
    found, level = np.zeros((len(box), values.shape[1]), dtype=np.int64), 0
    while (first < last).any():
        keys = (np.arange(len(lat)) >> level) * (len(lat) + 1) + rank
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], np.zeros((len(lat) + 1, values.shape[1]), dtype=np.int64)
        np.cumsum(values[order], axis=0, out=sums[1:])

        def add(rows: np.ndarray, block: np.ndarray) -> None:
            start = block * (len(lat) + 1)
            found[rows] += sums[np.searchsorted(keys, start + east[rows])] - sums[np.searchsorted(keys, start + west[rows])]

        rows = np.flatnonzero((first < last) & (first % 2 == 1))
        add(rows, first[rows])
        first[rows] += 1
        rows = np.flatnonzero((first < last) & (last % 2 == 1))
        last[rows] -= 1
        add(rows, last[rows])
        first, last, level = first // 2, last // 2, level + 1
    return found


def _matrix(table: pa.Table | pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch)
                            else table.column(c).to_numpy() for c in columns])


def _point_sums(points: DataFrame) -> DataFrame:
    """One row per distinct place, with ``SUMS`` of its footprints."""
    area = F.coalesce(F.sum(exact_area()), F.lit(0)).cast("decimal(38,10)")
    sums = points.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("rows"), F.count(exact_area()).alias("areas"), area.alias("area"))
    whole = sums.withColumn("whole", F.floor("area").cast("decimal(28,0)"))
    large = whole.withColumn("large", F.floor(F.col("whole") / 1_000_000_000).cast("long"))
    return large.select(
        "latitude", "longitude", "rows", "areas", "large",
        (F.col("whole") - F.col("large").cast("decimal(19,0)") * F.lit(1_000_000_000)).cast("long").alias("metres"),
        ((F.col("area") - F.col("whole")) * F.lit(10_000_000_000)).cast("long").alias("small"))


def box_area_stats(points: DataFrame, boxes: DataFrame, t: float = 0.0) -> DataFrame:
    """Footprints with confidence >= t in each closed box: ``count``, ``avg_area``, ``total_area``.

    ``boxes`` holds ``BOX`` as doubles and any other columns that tell its rows apart; the result
    has one row for each distinct row. A box with a missing bound, or with bounds the wrong way
    round, is empty. Sums are exact, as those of zones are: 0 and 0.0 for an empty box, and no
    mean where no area is known.
    """
    spark, out = points.sparkSession, work_path(points.sparkSession, "boxes")
    known = passing(points, t).where("NOT isnan(latitude) AND NOT isnan(longitude)")
    total = known.count()
    side = min(MOST_STRIPS, max(1, ceil(sqrt(total / CELL_POINTS))))
    sample = known.select("latitude", "longitude").sample(min(1.0, SAMPLE_POINTS / max(1, total)), seed=1).toPandas()
    grid = Grid(sample.to_numpy(dtype=float), side)

    @F.pandas_udf("int")
    def cell_of(lat: pd.Series, lon: pd.Series) -> pd.Series:
        strip = grid.strip(lat.to_numpy())
        return pd.Series(strip * side + grid.place(strip, lon.to_numpy()))

    _point_sums(known).withColumn("cell", cell_of("latitude", "longitude")).write.parquet(f"{out}/points")
    places = spark.read.parquet(f"{out}/points")
    before = np.zeros((side, side + 1, len(SUMS)), dtype=np.int64)
    per_cell = places.groupBy("cell").agg(*[F.sum(c).alias(c) for c in SUMS], F.count(F.lit(1)).alias("places"))
    cells = per_cell.collect()  # at most MOST_STRIPS squared
    for row in cells:
        before[row["cell"] // side, row["cell"] % side + 1] = [row[c] for c in SUMS]
    before = before.cumsum(axis=1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inner, row, cell = grid.pieces(_matrix(batch, BOX).astype(float), before)
            rows = np.concatenate([np.arange(len(inner)), row])
            sums = np.concatenate([inner, np.zeros((len(row), len(SUMS)), dtype=np.int64)])
            cell = np.concatenate([np.full(len(inner), -1), cell]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(rows)).columns, *map(pa.array, sums.T), pa.array(cell)],
                names=[*names, *SUMS, "cell"])

    # Plain names keep the callers' columns apart from those that are added.
    extra = [c for c in boxes.columns if c not in BOX]
    names = [*BOX, *[f"key{n}" for n in range(len(extra))]]
    distinct = boxes.select(*BOX, *[F.col(f"`{c}`").alias(name) for c, name in zip(extra, names[4:])]).distinct()
    kinds = [f"{name} {kind}" for name, kind in distinct.dtypes]
    distinct.mapInArrow(cut, ", ".join([*kinds, *[f"{c} long" for c in SUMS], "cell int"])).write.parquet(f"{out}/pieces")
    pieces = spark.read.parquet(f"{out}/pieces")
    edges = pieces.where("cell >= 0")

    groups = F.ceil(F.col("places") / GROUP_ROWS).cast("int").alias("point_groups")
    sizes = edges.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("box_groups"))
    sizes = F.broadcast(sizes.join(per_cell.select("cell", groups), "cell"))

    def share(df: DataFrame, by: list[str], own: str, other: str) -> DataFrame:
        """Deal rows to the groups of their kind, once for each group of the other kind."""
        mine, theirs = F.pmod(F.xxhash64(*by), F.col(own)).cast("int"), F.sequence(F.lit(0), F.col(other) - 1)
        return df.join(sizes, "cell").select(*df.columns, mine.alias(own[:-1]), F.explode(theirs).alias(other[:-1]))

    def meet(here: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(here) or not len(asked):
            return asked.select([*names, *SUMS]).slice(0, 0)
        place = _matrix(here, ["latitude", "longitude"])
        sums = sums_in_boxes(place[:, 0], place[:, 1], _matrix(here, SUMS), _matrix(asked, BOX))
        return pa.table([*asked.select(names).columns, *map(pa.array, sums.T)], names=[*names, *SUMS])

    group = ["cell", "point_group", "box_group"]
    on_edge = share(places, ["latitude", "longitude"], "point_groups", "box_groups").groupBy(*group).cogroup(
        share(edges, names, "box_groups", "point_groups").groupBy(*group)
    ).applyInArrow(meet, ", ".join([*kinds, *[f"{c} long" for c in SUMS]]))
    every = pieces.where("cell < 0").select(*names, *SUMS).unionByName(on_edge)
    summed = every.groupBy(*names).agg(*[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in SUMS])
    area = (F.col("large") * F.lit(1_000_000_000) + F.col("metres")).cast("decimal(28,0)") + (
        F.col("small").cast("decimal(28,0)") * F.lit("0.0000000001").cast("decimal(10,10)"))
    area = area.cast("decimal(38,10)").cast("double")
    n = F.col("rows").cast("long")
    return summed.select(*BOX, *[F.col(name).alias(c) for c, name in zip(extra, names[4:])], n.alias("count"),
                         _avg_area(n, F.col("areas").cast("long"), area).alias("avg_area"), area.alias("total_area"))

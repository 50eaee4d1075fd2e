"""Keeping the zonal answers up to date with new footprint releases.

All five zonal answers follow from one small table: per zone and confidence, the number of
footprints, of those with an area, and the exact sum of areas. A release changes it by its
added and removed rows alone, so the footprints that stay are never read again. As the sums
are exact decimals, the updated answers equal a full recomputation to the last digit.

Tables lie in ``root``, one folder per release number. Applying a release again starts from
the release before it and writes the same tables, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators.zonal import AREA_SUM_TYPE, CLIENT_THRESHOLDS, cumulative_table, zone_confidence_counts, zone_report
from zonalytics.streaming.micro import batch_ids, latest_state, read_state, write_batch

COUNTS = f"zone_id string, x double, c long, ca long, sa {AREA_SUM_TYPE}"
SUMS = ("c", "ca", "sa")


def first_release(footprints: DataFrame, zones: DataFrame, root: str, number: int = 0) -> None:
    """Reduce a whole release to its counts, for later ones to build on."""
    write_batch(zone_confidence_counts(footprints, zones), f"{root}/counts", number)


def apply_release(added: DataFrame, removed: DataFrame, zones: DataFrame, root: str, number: int) -> None:
    """Bring the counts up to date with release ``number`` from its added and removed rows.

    Each removed row takes away one equal row. Rows outside all zones don't matter.
    """
    spark = added.sparkSession
    if not any(n < number for n in batch_ids(spark, f"{root}/counts")):
        raise ValueError(f"no release before {number} is stored in {root}")
    changes = {"added": zone_confidence_counts(added, zones), "removed": zone_confidence_counts(removed, zones)}
    for name, counts in changes.items():
        write_batch(counts, f"{root}/{name}", number)
    less = latest_state(spark, f"{root}/removed", COUNTS, number).select("zone_id", "x", *[(-F.col(c)).cast(dict(changes["removed"].dtypes)[c]).alias(c) for c in SUMS])
    parts = read_state(spark, f"{root}/counts", number, COUNTS).unionByName(latest_state(spark, f"{root}/added", COUNTS, number)).unionByName(less)
    merged = parts.groupBy("zone_id", "x").agg(*[F.sum(c).alias(c) for c in SUMS]).where("c <> 0")
    if merged.where("c < 0").limit(1).count():
        raise ValueError(f"release {number} removes footprints that the release before it doesn't have")
    write_batch(merged, f"{root}/counts", number)


def release_answers(spark: SparkSession, zones: DataFrame, root: str, thresholds: Sequence[float] = CLIENT_THRESHOLDS) -> DataFrame:
    """The zonal answers of the latest release, and how many rows it added and removed in each.

    One row per zone and threshold; an answer changed if ``added`` or ``removed`` isn't zero.
    """
    answers = zone_report(None, zones, thresholds, latest_state(spark, f"{root}/counts", COUNTS))
    probes = answers.select("zone_id", F.col("confidence_min").alias("x"))
    for name in ("added", "removed"):
        changed = cumulative_table(None, zones, probes, latest_state(spark, f"{root}/{name}", COUNTS)).select(
            "zone_id", F.col("x").alias("confidence_min"), F.col("c").alias(name))
        answers = answers.join(changed, ["zone_id", "confidence_min"], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return answers.drop("n")

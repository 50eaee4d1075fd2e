"""The five zonal queries (count, area statistics, density, density comparison and the
confidence histogram) and the reports built from them.

Single-threshold queries filter on confidence before the zone join, so the predicate and
the zone boxes reach the Parquet scan; the per-zone aggregate is combined map-side, so a
zone holding most rows costs no more than any other. Queries over many thresholds at once
use a cumulative table: footprints are aggregated to (zone, confidence) and running sums
over descending confidence give, for any cut point x, the rows with confidence >= x. That
table is bounded by zones x distinct confidences, whatever the number of footprints.
Every zone of the catalog answers, empty zones with zeros (the catalog is the left side).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.buckets import ABOVE_ONE, equal_width_bucket, equal_width_edge, explicit_bucket, validate_edges
from zonalytics.functions.columns import zone_number
from zonalytics.functions.dimension import broadcast_if_small
from zonalytics.operators.spatial import any_zone_predicate, assign_zones, in_box, _literal_boxes
from zonalytics.sources.footprints import POINT_COLUMNS, clean_points

BUCKET_TYPE = "array<struct<bucket:int,min:double,max:double,count:bigint>>"

# The thresholds the load client sends: k / 100 for k = 0..90.
CLIENT_THRESHOLDS = [k / 100 for k in range(91)]


def passing(points: DataFrame, t: float) -> DataFrame:
    """Footprints with confidence >= t; NULL and NaN confidence never pass."""
    c = F.col("confidence")
    return points.where((c >= F.lit(float(t))) & ~F.isnan(c))


# Areas are added up as decimals: unlike sums of doubles, theirs don't depend on the order of rows.
AREA_TYPE, AREA_SUM_TYPE = "decimal(28,10)", "decimal(38,10)"


def exact_area() -> Column:
    """The building area to ten decimals; NULL if missing or beyond 10^18 square metres."""
    return F.col("area_in_meters").try_cast(AREA_TYPE)


def _zone_aggregates(points: DataFrame, zones: DataFrame, t: float) -> DataFrame:
    pairs = assign_zones(passing(points, t), zones)
    agg = pairs.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(exact_area()).alias("_na"),
        F.sum(exact_area()).alias("_sa"),
    )
    return zones.select("zone_id", "area_km2").join(agg, "zone_id", "left")


def zone_count(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Q1: footprints per zone with confidence >= t; 0 for an empty zone."""
    a = _zone_aggregates(points, zones, t)
    return a.select("zone_id", F.coalesce("_n", F.lit(0)).cast("long").alias("count"))


def _avg_area(n: Column, na: Column, sa: Column) -> Column:
    return F.when(n == 0, F.lit(0.0)).when(na == 0, F.lit(None).cast("double")).otherwise(sa / na)


def zone_area_stats(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Q2: n (rows, areas missing or not), mean and total of the known areas per zone."""
    a = _zone_aggregates(points, zones, t)
    n, na, sa = F.coalesce("_n", F.lit(0)), F.coalesce("_na", F.lit(0)), F.coalesce("_sa", F.lit(0.0))
    return a.select(
        "zone_id", n.cast("long").alias("n"), _avg_area(n, na, sa).alias("avg_area"), sa.cast("double").alias("total_area")
    )


def zone_density(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Q3: footprints with confidence >= t per declared km2."""
    a = _zone_aggregates(points, zones, t)
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return a.select("zone_id", n.alias("count"), "area_km2", (n / F.col("area_km2")).alias("density"))


def _winner(id_a: Column, id_b: Column, da: Column, db: Column) -> Column:
    """Zone A wins only with a strictly higher density; a tie goes to zone B."""
    return F.when(da > db, id_a).otherwise(id_b)


def compare_density(points: DataFrame, zones: DataFrame, pairs: DataFrame, t: float = 0.0) -> DataFrame:
    """Q4 for each distinct (zone_id_a, zone_id_b) pair naming two catalog zones."""
    # One row per catalog zone; adaptive execution broadcasts it from its measured size.
    d = zone_density(points, zones, t).select("zone_id", "density")
    p = pairs.select("zone_id_a", "zone_id_b").distinct()
    da = d.select(F.col("zone_id").alias("zone_id_a"), F.col("density").alias("zone_a"))
    db = d.select(F.col("zone_id").alias("zone_id_b"), F.col("density").alias("zone_b"))
    out = p.join(da, "zone_id_a").join(db, "zone_id_b")
    return out.select(
        "zone_id_a", "zone_id_b", "zone_a", "zone_b",
        _winner(F.col("zone_id_a"), F.col("zone_id_b"), F.col("zone_a"), F.col("zone_b")).alias("winner"),
    )


def all_pairs_density(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Q4 for every ordered pair of catalog zones, a zone with itself included (m*m rows).

    The catalog is paired with itself, as every pair is asked for; each side is then an
    equi-join to the per-zone densities.
    """
    ids = zones.select("zone_id").distinct()
    pairs = ids.select(F.col("zone_id").alias("zone_id_a")).crossJoin(ids.select(F.col("zone_id").alias("zone_id_b")))
    return compare_density(points, zones, pairs, t)


def zone_density_ranking(points: DataFrame, zones: DataFrame, t: float = 0.0) -> DataFrame:
    """Zones by density, highest first; equal densities share a rank (1 + strictly higher)."""
    d = zone_density(points, zones, t).select("zone_id", "density")
    # One row per zone: ranking the catalog in one partition is bounded by its size.
    w = Window.orderBy(F.col("density").desc())
    return d.select("zone_id", "density", F.rank().over(w).cast("int").alias("rank"))


def confidence_histogram(points: DataFrame, zones: DataFrame, t: float = 0.0, bins: int = 5) -> DataFrame:
    """Q5: equal-width confidence buckets on [0, 1] per zone, empty buckets included."""
    if int(bins) != bins or bins < 1:
        raise ValueError(f"bins must be a positive integer, got {bins!r}")
    nb = F.lit(int(bins))
    pairs = assign_zones(passing(points, t), zones)
    counts = (
        pairs.select("zone_id", equal_width_bucket(F.col("confidence"), nb).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("zone_id", "bucket")
        .count()
    )
    grid = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(int(bins) - 1))).alias("bucket"))
    return grid.join(counts, ["zone_id", "bucket"], "left").select(
        "zone_id",
        F.col("bucket").cast("int").alias("bucket"),
        equal_width_edge(F.col("bucket"), nb).alias("min"),
        equal_width_edge(F.col("bucket") + 1, nb).alias("max"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def confidence_histogram_edges(points: DataFrame, zones: DataFrame, edges: Sequence[float], t: float = 0.0) -> DataFrame:
    """Q5 with explicit edges: per zone, counts between consecutive edges (last closed)."""
    edges = validate_edges(edges)
    pairs = assign_zones(passing(points, t), zones)
    counts = (
        pairs.select("zone_id", explicit_bucket(F.col("confidence"), edges).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("zone_id", "bucket")
        .count()
    )
    bounds = F.array(*[F.struct(F.lit(i).alias("bucket"), F.lit(lo).alias("min"), F.lit(hi).alias("max"))
                       for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    grid = zones.select("zone_id", F.explode(bounds).alias("b")).select("zone_id", "b.*")
    return grid.join(counts, ["zone_id", "bucket"], "left").select(
        "zone_id", F.col("bucket").cast("int").alias("bucket"), "min", "max",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


# ---------------------------------------------------------------------------------------
# Cumulative table: answers at many thresholds from one aggregation.


# Confidence range [0, 1] is cut into this many chunks for the cumulative sums.
CUM_CHUNKS = 1024


def _chunk(x: Column) -> Column:
    """Chunk of a cut point; values outside [0, 1] fall in chunks -1 and CUM_CHUNKS."""
    return F.least(F.greatest(F.floor(x * F.lit(float(CUM_CHUNKS))), F.lit(-1)), F.lit(CUM_CHUNKS)).cast("int")


def zone_confidence_counts(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Footprints reduced to (zone_id, x = confidence): rows ``c``, rows with an area
    ``ca`` and area sum ``sa``, combined map-side. Bounded by zones x distinct scores."""
    c = F.col("confidence")
    pairs = assign_zones(points.where(c.isNotNull() & ~F.isnan(c)), zones)
    return pairs.groupBy("zone_id", F.col("confidence").alias("x")).agg(
        F.count(F.lit(1)).alias("c"), F.count(exact_area()).alias("ca"),
        F.coalesce(F.sum(exact_area()), F.lit(0).cast(AREA_SUM_TYPE)).alias("sa"),
    )


def cumulative_table(points: DataFrame | None, zones: DataFrame, probes: DataFrame,
                     counts: DataFrame | None = None) -> DataFrame:
    """For each distinct (zone_id, x) of ``probes``: rows, rows with an area, and the area
    sum of the zone's footprints with confidence >= x.

    Footprints are first reduced to (zone_id, confidence) (or ``counts``, that reduction
    computed earlier); the probes join that small table as zero rows, and a running sum
    per zone over descending confidence gives every cut point at once.
    """
    agg = counts if counts is not None else zone_confidence_counts(points, zones)
    p = probes.select("zone_id", F.col("x").cast("double").alias("x")).distinct()
    zero = p.select("zone_id", "x", F.lit(0).cast("long").alias("c"), F.lit(0).cast("long").alias("ca"),
                    F.lit(0).cast(AREA_SUM_TYPE).alias("sa"))
    merged = agg.unionByName(zero).groupBy("zone_id", "x").agg(
        F.sum("c").alias("c"), F.sum("ca").alias("ca"), F.sum("sa").alias("sa"))
    # A two-level prefix sum, so no window partition holds a whole zone: chunk totals per
    # zone (zones x CUM_CHUNKS rows) give the sum above each chunk, and running sums run
    # only inside one (zone, chunk).
    chunked = merged.withColumn("_k", _chunk(F.col("x")))
    totals = chunked.groupBy("zone_id", "_k").agg(F.sum("c").alias("kc"), F.sum("ca").alias("kca"), F.sum("sa").alias("ksa"))
    above_w = Window.partitionBy("zone_id").orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = totals.select("zone_id", "_k", F.coalesce(F.sum("kc").over(above_w), F.lit(0)).alias("_ac"),
                          F.coalesce(F.sum("kca").over(above_w), F.lit(0)).alias("_aca"),
                          F.coalesce(F.sum("ksa").over(above_w), F.lit(0).cast(AREA_SUM_TYPE)).alias("_asa"))
    w = Window.partitionBy("zone_id", "_k").orderBy(F.col("x").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = chunked.select("zone_id", "_k", "x", F.sum("c").over(w).alias("c"), F.sum("ca").over(w).alias("ca"),
                            F.sum("sa").over(w).alias("sa"))
    cum = within.join(p, ["zone_id", "x"]).join(above, ["zone_id", "_k"]).select(
        "zone_id", "x", (F.col("c") + F.col("_ac")).alias("c"), (F.col("ca") + F.col("_aca")).alias("ca"),
        (F.col("sa") + F.col("_asa")).alias("sa"))
    return cum


def _five_bucket_roles(t: Column, bins: int = 5) -> Column:
    """(role, x) probes for the total and each bucket's bounds, as an array of structs."""
    items = [F.struct(F.lit("t").alias("role"), t.alias("x"))]
    edges = [i * (1.0 / bins) for i in range(bins)] + [ABOVE_ONE]
    for i, e in enumerate(edges):
        items.append(F.struct(F.lit(f"e{i}").alias("role"), F.greatest(t, F.lit(e)).alias("x")))
    return F.array(*items)


def _distribution(bins: int = 5) -> Column:
    """Assemble bucket counts from grouped (role, c) rows: C(max(t, lo)) - C(max(t, hi))."""
    def at(role: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("role") == role, F.col("c"))), F.lit(0))
    nb = F.lit(bins)
    return F.array(*[
        F.struct(F.lit(i).alias("bucket"), equal_width_edge(F.lit(i), nb).alias("min"),
                 equal_width_edge(F.lit(i + 1), nb).alias("max"), (at(f"e{i}") - at(f"e{i + 1}")).cast("long").alias("count"))
        for i in range(bins)
    ]).cast(BUCKET_TYPE)


def zone_report(points: DataFrame | None, zones: DataFrame, thresholds: Iterable[float] = (0.0,),
                counts: DataFrame | None = None) -> DataFrame:
    """All five zonal answers per zone and distinct threshold, with a five-bucket histogram.

    ``counts`` may hold the footprints already reduced by ``zone_confidence_counts``."""
    ts = sorted({float(t) for t in thresholds})
    rows = zones.select("zone_id", "area_km2", F.explode(F.array(*[F.lit(t) for t in ts])).alias("confidence_min"))
    probes = rows.select("zone_id", "confidence_min", F.explode(_five_bucket_roles(F.col("confidence_min"))).alias("p"))
    probes = probes.select("zone_id", "confidence_min", "p.role", "p.x")
    cum = cumulative_table(points, zones, probes.select("zone_id", "x"), counts)
    looked = probes.join(cum, ["zone_id", "x"], "left").groupBy("zone_id", "confidence_min").agg(
        F.coalesce(F.max(F.when(F.col("role") == "t", F.col("c"))), F.lit(0)).alias("_n"),
        F.coalesce(F.max(F.when(F.col("role") == "t", F.col("ca"))), F.lit(0)).alias("_na"),
        F.coalesce(F.max(F.when(F.col("role") == "t", F.col("sa"))), F.lit(0.0)).alias("_sa"),
        _distribution().alias("distribution"),
    )
    out = rows.join(looked, ["zone_id", "confidence_min"], "left")
    n = F.col("_n").cast("long")
    return out.select(
        "zone_id", "confidence_min", n.alias("count"), n.alias("n"),
        _avg_area(n, F.col("_na"), F.col("_sa")).alias("avg_area"), F.col("_sa").cast("double").alias("total_area"),
        (n / F.col("area_km2")).alias("density"), "distribution",
    )


def density_threshold_curve(points: DataFrame, zones: DataFrame, thresholds: Sequence[float] = CLIENT_THRESHOLDS) -> DataFrame:
    """Count and density per zone at each client threshold (0.00 to 0.90 by default)."""
    rows = zones.select("zone_id", "area_km2", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("x"))
    cum = cumulative_table(points, zones, rows.select("zone_id", "x"))
    out = rows.join(cum, ["zone_id", "x"], "left")
    n = F.coalesce("c", F.lit(0)).cast("long")
    return out.select("zone_id", F.col("x").alias("confidence_min"), n.alias("count"), (n / F.col("area_km2")).alias("density"))


def zone_density_by_band(points: DataFrame, zones: DataFrame, bands: int = 10) -> DataFrame:
    """Density per zone and confidence band, and the zone's rank at the band's lower edge.

    The bands cut [0, 1] evenly; the last one also holds 1.0. ``density_from`` counts all
    footprints from the lower edge up, scores above 1 included. Footprints are reduced to one
    count per zone and band; everything else is computed from those.
    """
    score = F.col("confidence")
    band = F.when(score > 1, F.lit(bands)).otherwise(explicit_bucket(score, [b / bands for b in range(bands + 1)]))
    counts = assign_zones(passing(points, 0.0), zones).groupBy("zone_id", band.alias("band")).count()
    grid = zones.select("zone_id", "area_km2", F.explode(F.sequence(F.lit(0), F.lit(bands))).alias("band"))
    n = F.coalesce("count", F.lit(0)).cast("long")
    upwards = Window.partitionBy("zone_id").orderBy(F.col("band").desc())
    by_band = grid.join(counts, ["zone_id", "band"], "left").select(
        "zone_id", "band", n.alias("count"), (n / F.col("area_km2")).alias("density"),
        (F.sum(n).over(upwards) / F.col("area_km2")).alias("density_from"))
    # One row per catalog zone in each group.
    highest = Window.partitionBy("band").orderBy(F.col("density_from").desc())
    return by_band.where(F.col("band") < bands).select(
        "zone_id", "band", (F.col("band") / bands).alias("conf_min"), ((F.col("band") + 1) / bands).alias("conf_max"),
        "count", "density", "density_from", F.rank().over(highest).cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------
# Catalog geometry.


def _ordered_first(id_a: Column, id_b: Column) -> Column:
    na, nb = zone_number(id_a), zone_number(id_b)
    return F.when(na.isNotNull() & nb.isNotNull(), (na < nb) | ((na == nb) & (id_a < id_b))).otherwise(id_a < id_b)


def zone_overlaps(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Unordered pairs of zones whose closed boxes share a point, the shared box, and the
    footprints inside it (any confidence, repeats counted)."""
    a = zones.select(*[F.col(c).alias(f"{c}_a") for c in ["zone_id", "lat_min", "lat_max", "lon_min", "lon_max"]])
    b = broadcast_if_small(zones.select(*[F.col(c).alias(f"{c}_b") for c in ["zone_id", "lat_min", "lat_max", "lon_min", "lon_max"]]))
    cond = (
        (F.col("lat_min_a") <= F.col("lat_max_b")) & (F.col("lat_min_b") <= F.col("lat_max_a"))
        & (F.col("lon_min_a") <= F.col("lon_max_b")) & (F.col("lon_min_b") <= F.col("lon_max_a"))
        & _ordered_first(F.col("zone_id_a"), F.col("zone_id_b"))
    )
    shared = a.join(b, cond).select(
        "zone_id_a", "zone_id_b",
        F.greatest("lat_min_a", "lat_min_b").alias("lat_min"), F.least("lat_max_a", "lat_max_b").alias("lat_max"),
        F.greatest("lon_min_a", "lon_min_b").alias("lon_min"), F.least("lon_max_a", "lon_max_b").alias("lon_max"),
    ).withColumn("zone_id", F.concat_ws("\u0000", "zone_id_a", "zone_id_b"))
    counts = assign_zones(points, shared.select("zone_id", "lat_min", "lat_max", "lon_min", "lon_max")) \
        .groupBy("zone_id").agg(F.count(F.lit(1)).alias("shared_count"))
    return shared.join(counts, "zone_id", "left").select(
        "zone_id_a", "zone_id_b", "lat_min", "lat_max", "lon_min", "lon_max",
        F.coalesce("shared_count", F.lit(0)).cast("long").alias("shared_count"),
    )


def _containment(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Per footprint row: has_point, the number of zones containing it and on_edge."""
    pts = clean_points(points)
    lat, lon = F.col("latitude"), F.col("longitude")
    has_point = (lat.isNotNull() & lon.isNotNull()).alias("has_point")
    boxes = _literal_boxes(zones)
    if boxes is not None:
        # A small catalog becomes per-row expressions: no join and no shuffle.
        inside = [F.coalesce(in_box(lat, lon, F.lit(a), F.lit(b), F.lit(c), F.lit(d)), F.lit(False))
                  for _, a, b, c, d in boxes]
        edge = [ins & ((lat == F.lit(a)) | (lat == F.lit(b)) | (lon == F.lit(c)) | (lon == F.lit(d)))
                for ins, (_, a, b, c, d) in zip(inside, boxes)]
        n_zones = sum((i.cast("int") for i in inside), F.lit(0))
        on_edge = F.greatest(F.lit(False), F.lit(False), *edge) if edge else F.lit(False)
        return pts.select(has_point, n_zones.alias("zones"), on_edge.alias("on_edge"))
    keyed = pts.withColumn("_rid", F.monotonically_increasing_id())
    z = zones.select("zone_id", "lat_min", "lat_max", "lon_min", "lon_max")
    pairs = assign_zones(keyed.select(*POINT_COLUMNS, "_rid"), z, extra=("lat_min", "lat_max", "lon_min", "lon_max"),
                         carry=("_rid",))
    per_rid = pairs.groupBy("_rid").agg(
        F.count(F.lit(1)).alias("zones"),
        F.max((F.col("latitude") == F.col("lat_min")) | (F.col("latitude") == F.col("lat_max"))
              | (F.col("longitude") == F.col("lon_min")) | (F.col("longitude") == F.col("lon_max"))).alias("on_edge"),
    )
    return keyed.join(per_rid, "_rid", "left").select(
        has_point, F.coalesce("zones", F.lit(0)).alias("zones"), F.coalesce("on_edge", F.lit(False)).alias("on_edge"))


def zone_coverage(points: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: all rows, rows with a point, rows in no / one / several zones, on an edge."""
    per_row = _containment(points, zones)
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("has_point").alias("with_point"),
        F.count_if(F.col("has_point") & (F.col("zones") == 0)).alias("in_no_zone"),
        F.count_if(F.col("has_point") & (F.col("zones") == 1)).alias("in_one_zone"),
        F.count_if(F.col("has_point") & (F.col("zones") > 1)).alias("in_several_zones"),
        F.count_if("on_edge").alias("on_edge"),
    )


def footprint_quality_profile(raw: DataFrame) -> DataFrame:
    """Per footprint column: nulls, NaN, out-of-range values, min and max, plus the number
    of exact repeated rows over all columns of the table.

    One shuffle: rows are first grouped on all columns (two nulls and two NaN are equal
    in Spark's grouping), and every statistic is then a weighted sum over distinct rows.
    """
    ranges = {
        "latitude": (F.col("latitude") < -90) | (F.col("latitude") > 90),
        "longitude": (F.col("longitude") < -180) | (F.col("longitude") > 180),
        "area_in_meters": F.col("area_in_meters") <= 0,
        "confidence": (F.col("confidence") < 0) | (F.col("confidence") > 1),
    }
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_w"))
    w = F.col("_w")
    aggs = [F.sum(w).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for c in POINT_COLUMNS:
        v = F.col(c)
        num = F.when(~F.isnan(v), v)
        aggs += [
            F.coalesce(F.sum(F.when(v.isNull(), w)), F.lit(0)).alias(f"{c}__nulls"),
            F.coalesce(F.sum(F.when(F.isnan(v), w)), F.lit(0)).alias(f"{c}__nans"),
            F.coalesce(F.sum(F.when(~F.isnan(v) & ranges[c], w)), F.lit(0)).alias(f"{c}__oor"),
            F.min(num).alias(f"{c}__min"), F.max(num).alias(f"{c}__max"),
        ]
    stats = grouped.agg(*aggs)
    per_col = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__nans").cast("long").alias("nans"), F.col(f"{c}__oor").cast("long").alias("out_of_range"),
                 F.col(f"{c}__min").alias("minimum"), F.col(f"{c}__max").alias("maximum"))
        for c in POINT_COLUMNS
    ])
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return stats.select(rows.alias("rows"), (rows - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                        F.explode(per_col).alias("p")).select(
        "p.column", "rows", "p.nulls", "p.nans", "p.out_of_range", "p.minimum", "p.maximum", "repeated_rows")

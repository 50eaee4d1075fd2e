"""Ready-made jobs over result lifetimes: fixed-lifetime periods of the log, what an
unlimited store would have reused, how each run's misses and hits arose, and the stored
results table (``result_store.parquet``): lookups, refreshes, compaction, live periods,
occupancy and audits, plus a replay of each run's requests through a fresh store.

Range questions ("is there a miss of this key within the lifetime before x?") are
answered through time cells as wide as the lifetime: a window [x - ttl, x] touches only
x's cell and the one before, so each event is checked against two small per-cell
aggregates by equi-joins on (run, key, cell). A hot key is thereby spread over its cells
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonalytics.functions.columns import from_micros, micros_between, nan_to_null, to_micros
from zonalytics.functions.dimension import broadcast_if_small
from zonalytics.operators import requests as R
from zonalytics.operators.expiry import DEFAULT_TTL_S, NEVER, period_starts, ttl_periods
from zonalytics.operators.metrics import HIT, MISS, SOURCE_FOR
from zonalytics.plans.logs import log_table
from zonalytics.plans.requests import CHECKED_CTE, answer_request_table, checked_requests, valid_requests
from zonalytics.plans.zonal import catalog, footprint_points
from zonalytics.session import work_path
from zonalytics.sources.tables import read_table

STORE_COLUMNS = ["key", "run_id", "value", "written_at", "expires_at"]
US = 1_000_000


def store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_store", STORE_COLUMNS).select(*STORE_COLUMNS)


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments", ["run_id", "ttl_s", "started_at", "ended_at", "cache_mb"])


def _with_run_ttl(df: DataFrame, runs: DataFrame, default: int | None = None) -> DataFrame:
    """Attach the run's lifetime (runs is a one-row-per-run dimension table). Rows of an
    unknown run are dropped, or get the lifetime ``default`` if one is given."""
    known = broadcast_if_small(runs.select("run_id", "ttl_s"))
    if default is None:
        return df.join(known, "run_id")
    return df.join(known, "run_id", "left").withColumn("ttl_s", F.coalesce("ttl_s", F.lit(default)))


def is_error_value(value: Column) -> Column:
    """A stored value that is an error object rather than a result."""
    v = F.try_parse_json(value)
    return F.coalesce(F.try_variant_get(v, "$.error", "variant").isNotNull(), F.lit(False))


def live_at(at: Column) -> Column:
    """A store row holds a live result at time ``at``."""
    return (F.col("written_at") <= at) & (F.col("expires_at").isNull() | (at < F.col("expires_at")))


# ---------------------------------------------------------------------------------------
# Fixed-lifetime periods of the log.

DEFAULT_TTLS = (30, 60, 120, 300, 600, 1800, 3600)


def ttl_dedup(spark: SparkSession, data_dir: str, ttl_s: int = 300) -> DataFrame:
    return ttl_periods(log_table(spark, data_dir), ["run_id", "key"], "ts", ttl_s)


def ttl_hit_curve(spark: SparkSession, data_dir: str, ttls: Sequence[int] = DEFAULT_TTLS) -> DataFrame:
    """All lifetimes in one ordered scan: each (run, key, time) row carries one period
    start per lifetime, and openers are the rows at their own period start."""
    ttls = list(ttls)
    starts = period_starts(log_table(spark, data_dir), ["run_id", "key"], "ts", ttls)
    aggs = [F.sum("_n").alias("events")] + [F.count_if(F.col("_t") == F.col(f"_p{j}")).alias(f"_o{j}")
                                             for j in range(len(ttls))]
    per_run = starts.groupBy("run_id").agg(*aggs)
    curve = F.array(*[F.struct(F.lit(int(t)).alias("ttl_s"), F.col(f"_o{j}").alias("periods"))
                      for j, t in enumerate(ttls)])
    out = per_run.select("run_id", F.col("events").cast("long").alias("events"), F.explode(curve).alias("_c"))
    hits = F.col("events") - F.col("_c.periods")
    return out.select("run_id", "_c.ttl_s", "events", F.col("_c.periods").cast("long").alias("periods"),
                      hits.cast("long").alias("hits"), (hits / F.col("events")).alias("hit_rate"))


def hit_rate_by_ttl(spark: SparkSession, data_dir: str, ttls: Sequence[int] = (30, 60, 300, 900)) -> DataFrame:
    """Hit rate of an unlimited store at each of a few lifetimes; repeated ones count once."""
    return ttl_hit_curve(spark, data_dir, tuple(dict.fromkeys(ttls))).drop("periods")


def ideal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed hits beside an unlimited store's hits at the run's own lifetime."""
    log = _with_run_ttl(log_table(spark, data_dir), run_settings(spark, data_dir))
    starts = period_starts(log, ["run_id", "key"], "ts", [F.col("ttl_s")])
    periods = starts.groupBy("run_id").agg(F.count_if(F.col("_t") == F.col("_p0")).alias("_periods"))
    observed = log.groupBy("run_id", "ttl_s").agg(F.count(F.lit(1)).alias("events"),
                                                  F.count_if(F.col("outcome") == HIT).alias("observed_hits"))
    j = observed.join(periods, "run_id")
    ideal = (F.col("events") - F.col("_periods")).cast("long")
    return j.select("run_id", F.col("ttl_s").cast("int").alias("ttl_s"), "events", ideal.alias("ideal_hits"),
                    "observed_hits", (ideal / F.col("events")).alias("ideal_hit_rate"),
                    (F.col("observed_hits") / F.col("events")).alias("observed_hit_rate"),
                    ((ideal - F.col("observed_hits")) / F.col("events")).alias("gap"))


# Bytes that the service's results take, by query type; errors for other keys are short.
RESULT_BYTES = {"Q1": 50_000, "Q2": 100_000, "Q3": 100_000, "Q4": 50_000, "Q5": 300_000}
ERROR_BYTES = 100


def peak_memory(periods: DataFrame, caps: DataFrame) -> DataFrame:
    """The most bytes stored at one time per run, from periods (run_id, start_us, end_us, bytes).

    A running sum over all starts and ends would put a run in one task. So changes are added up
    by minute first; the running sums of the minutes then start those within each minute.
    """
    change = F.explode(F.array(F.struct(F.col("start_us").alias("at"), F.col("bytes").alias("bytes"), F.lit(1).alias("results")),
                               F.struct(F.col("end_us").alias("at"), (-F.col("bytes")).alias("bytes"), F.lit(-1).alias("results"))))
    steps = periods.select("run_id", change.alias("_c")).groupBy("run_id", "_c.at").agg(
        F.sum("_c.bytes").alias("bytes"), F.sum("_c.results").alias("results"))
    # A missing time counts before all minutes. As the minute is never null, the join below adds no null filter
    # to its steps; they stay the same as those that the minutes are summed from, and are computed once for both.
    steps = steps.withColumn("minute", F.coalesce(F.floor(F.col("at") / (60 * US)), F.lit(NEVER)))
    earlier = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = steps.groupBy("run_id", "minute").agg(F.sum("bytes").alias("_b"), F.sum("results").alias("_r")).select(
        "run_id", "minute", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_b", "_r")])
    within = Window.partitionBy("run_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = steps.join(minutes, ["run_id", "minute"]).select(
        "run_id", "at", (F.col("_b") + F.sum("bytes").over(within)).alias("bytes"), (F.col("_r") + F.sum("results").over(within)).alias("results")) \
        .where(F.col("at").isNotNull())
    peak = F.max(F.struct("bytes", (-F.col("at")).alias("before"), "results")).alias("_peak")
    found = held.join(caps, "run_id").groupBy("run_id", "cap_bytes").agg(
        peak, F.min(F.when(F.col("bytes") > F.col("cap_bytes"), F.col("at"))).alias("_full"))
    return found.select("run_id", "cap_bytes", F.col("_peak.bytes").alias("peak_bytes"), from_micros(-F.col("_peak.before")).alias("peak_at"),
                        F.col("_peak.results").alias("peak_results"), from_micros(F.col("_full")).alias("full_at"))


def memory_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the most memory that its unexpired results would take, and when they fill its cap."""
    runs = run_settings(spark, data_dir)
    log = _with_run_ttl(log_table(spark, data_dir), runs)
    starts = period_starts(log, ["run_id", "key"], "ts", [F.col("ttl_s")]).where(F.col("_t") == F.col("_p0"))
    kind = F.substring_index("key", ":", 1)
    size = F.lit(ERROR_BYTES)
    for name, count in RESULT_BYTES.items():
        size = F.when(kind == name, count).otherwise(size)
    periods = _with_run_ttl(starts, runs).select(
        "run_id", F.col("_t").alias("start_us"), (F.col("_t") + F.col("ttl_s").cast("long") * US).alias("end_us"), size.cast("long").alias("bytes"))
    caps = broadcast_if_small(runs.select("run_id", (F.col("cache_mb").cast("long") * 1024 * 1024).alias("cap_bytes")))
    return peak_memory(periods, caps)


def _cells(df: DataFrame, width_us: Column) -> DataFrame:
    return df.withColumn("_t", to_micros(F.col("ts"))).withColumn("_cell", F.floor(F.col("_t") / width_us))


def miss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misses as cold (no earlier row of the key), within a lifetime of an earlier miss
    (so the store must have dropped it), or expired."""
    log = _cells(_with_run_ttl(log_table(spark, data_dir), run_settings(spark, data_dir)),
                 F.col("ttl_s").cast("long") * US)
    keys = ["run_id", "key"]
    first = log.groupBy(*keys).agg(F.min("_t").alias("_first"))
    misses = log.where(F.col("outcome") == MISS)
    cells = misses.groupBy(*keys, "_cell").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    prev = cells.select(*keys, (F.col("_cell") + 1).alias("_cell"), F.col("_hi").alias("_prev_hi"))
    j = misses.select(*keys, "_cell", "_t", (F.col("ttl_s").cast("long") * US).alias("_life")) \
        .join(first, keys).join(cells, [*keys, "_cell"], "left").join(prev, [*keys, "_cell"], "left")
    # An earlier miss in (x - ttl, x): in the previous cell above x - ttl, or earlier in this cell.
    within = F.coalesce(F.col("_prev_hi") > F.col("_t") - F.col("_life"), F.lit(False)) | \
        F.coalesce(F.col("_lo") < F.col("_t"), F.lit(False))
    cold = F.col("_t") <= F.col("_first")
    label = F.when(cold, "cold").when(within, "within_ttl").otherwise("expired")
    agg = j.select("run_id", label.alias("_l")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("misses"), F.count_if(F.col("_l") == "cold").alias("cold"),
        F.count_if(F.col("_l") == "expired").alias("expired"), F.count_if(F.col("_l") == "within_ttl").alias("within_ttl"))
    return agg


def orphan_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with no miss of the same run and key within [x - ttl, x]."""
    log = _cells(_with_run_ttl(log_table(spark, data_dir), run_settings(spark, data_dir)),
                 F.col("ttl_s").cast("long") * US)
    keys = ["run_id", "key"]
    cells = log.where(F.col("outcome") == MISS).groupBy(*keys, "_cell").agg(F.min("_t").alias("_lo"),
                                                                            F.max("_t").alias("_hi"))
    prev = cells.select(*keys, (F.col("_cell") + 1).alias("_cell"), F.col("_hi").alias("_prev_hi"))
    hits = log.where(F.col("outcome") == HIT).select("ts", *keys, "latency_ms", "_t", "_cell",
                                                     (F.col("ttl_s").cast("long") * US).alias("_life"))
    j = hits.join(cells, [*keys, "_cell"], "left").join(prev, [*keys, "_cell"], "left")
    covered = F.coalesce(F.col("_prev_hi") >= F.col("_t") - F.col("_life"), F.lit(False)) | \
        F.coalesce(F.col("_lo") <= F.col("_t"), F.lit(False))
    return j.where(~covered).select("ts", "run_id", "key", nan_to_null("latency_ms").alias("latency_ms"))


# Reuse gap buckets in seconds; the last is open above.
GAP_EDGES = [0.0, 1.0, 10.0, 30.0, 60.0, 300.0, 3600.0]
GAP_CELL_S = 3600


def reuse_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive events of a key, bucketed per run.

    Gaps are found inside hourly cells by a window over (run, key, cell), and the gap
    into each cell's first event comes from the previous non-empty cell's last event (a
    window over the small per-cell table), so a hot key is split by time."""
    log = _cells(log_table(spark, data_dir), F.lit(GAP_CELL_S * US))
    keys = ["run_id", "key"]
    w = Window.partitionBy(*keys, "_cell").orderBy("_t")
    inner = log.select(*keys, "_cell", (F.col("_t") - F.lag("_t").over(w)).alias("_gap")) \
        .where(F.col("_gap").isNotNull())
    cells = log.groupBy(*keys, "_cell").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    wc = Window.partitionBy(*keys).orderBy("_cell")
    across = cells.select(*keys, (F.col("_lo") - F.lag("_hi").over(wc)).alias("_gap")).where(F.col("_gap").isNotNull())
    gaps = inner.select("run_id", "_gap").unionByName(across.select("run_id", "_gap"))
    g = F.col("_gap").cast("double") / US
    bucket = F.lit(len(GAP_EDGES) - 1)
    for i in range(len(GAP_EDGES) - 2, -1, -1):
        bucket = F.when(g < F.lit(GAP_EDGES[i + 1]), F.lit(i)).otherwise(bucket)
    counts = gaps.groupBy("run_id", bucket.alias("_b")).agg(F.count(F.lit(1)).alias("gaps"))
    edges = F.array(*[F.struct(F.lit(i).alias("_b"), F.lit(lo).alias("gap_lo"),
                               F.lit(GAP_EDGES[i + 1] if i + 1 < len(GAP_EDGES) else None).cast("double").alias("gap_hi"))
                      for i, lo in enumerate(GAP_EDGES)])
    grid = log.select("run_id").distinct().select("run_id", F.explode(edges).alias("_e")).select("run_id", "_e.*")
    return grid.join(counts, ["run_id", "_b"], "left").select(
        "run_id", "gap_lo", "gap_hi", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))


# ---------------------------------------------------------------------------------------
# The stored results table.

# A time inside the experiments, used when no lookup time is given.
DEFAULT_AS_OF = "2026-03-09 10:00:00"


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def live_results(store: DataFrame, at: Column) -> DataFrame:
    """One row per key live at a fixed time: the latest written, then the smallest value,
    then the latest expiry (null latest). A struct minimum is combined map-side."""
    live = store.where(live_at(at) & ~is_error_value(F.col("value")))
    order = F.struct(
        (-to_micros(F.col("written_at"))).alias("_w"), F.col("value").alias("_v"),
        F.coalesce(-to_micros(F.col("expires_at")), F.lit(-(2 ** 63) + 1)).alias("_e"),
        *[F.col(c).alias(c) for c in STORE_COLUMNS])
    return live.groupBy("key").agg(F.min(order).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in STORE_COLUMNS])


def prune_results(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the store compacted to its live state at ``as_of`` and return it."""
    out = work_path(spark, "store_pruned")
    live_results(store_table(spark, data_dir), _ts(as_of)).write.parquet(out)
    return spark.read.parquet(out)


def _lookup_snapshot(requests: DataFrame, store: DataFrame, at: Column) -> DataFrame:
    live = broadcast_if_small(live_results(store, at).select(F.col("key").alias("_k"), F.col("value").alias("_v")))
    return requests.join(live, requests["ref_key"] == live["_k"], "left")


LOOKUP_CELL_S = 3600


def _lookup_each(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Each request against the rows live at its own ts: the latest written wins; among
    equal write times, the smallest value text.

    Of the rows of a key with the same lifetime, the latest written expires last, so a
    request needs only that one for each lifetime. A running maximum over (key, lifetime,
    hour) finds it, and each hour starts from the last row of the hours before. The work
    grows with requests times lifetimes, of which a store has few."""
    cell, never = LOOKUP_CELL_S * US, -1
    place = ["_k", "_life", "_cell"]
    at_cell = F.floor(F.col("_t") / cell).alias("_cell")
    usable = F.col("value").isNotNull() & ~is_error_value(F.col("value"))
    life = F.coalesce(to_micros(F.col("expires_at")) - to_micros(F.col("written_at")), F.lit(never))
    written = store.where(usable & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("written_at")))) \
        .select(F.col("key").alias("_k"), life.alias("_life"), to_micros(F.col("written_at")).alias("_t"), "value") \
        .groupBy("_k", "_life", "_t").agg(F.min("value").alias("value")) \
        .select("_k", "_life", at_cell, "_t", F.struct(F.col("_t").alias("_w"), "value").alias("_row"))
    lives = written.select("_k", "_life").distinct()
    asked = requests.select(F.col("ref_key").alias("_k"), to_micros(F.col("ts")).alias("_t"),
                            F.struct(*requests.columns).alias("_request")) \
        .join(lives, "_k", "left").select("_k", "_life", at_cell, "_t", "_request")
    cells = written.select(*place, "_row").unionByName(asked.select(*place).distinct(), allowMissingColumns=True) \
        .groupBy(*place).agg(F.max("_row").alias("_last"))
    earlier = Window.partitionBy("_k", "_life").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.select(*place, (F.col("_cell") * cell).alias("_t"), F.max("_last").over(earlier).alias("_row"))
    events = written.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    upto = Window.partitionBy(*place).orderBy("_t", F.col("_request").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = events.select("_request", "_life", "_t", F.max("_row").over(upto).alias("_row")).where(F.col("_request").isNotNull())
    live = (F.col("_life") == never) | (F.col("_t") < F.col("_row._w") + F.col("_life"))
    best = F.min(F.when(live & F.col("_row").isNotNull(), F.struct((-F.col("_row._w")).alias("_nw"), F.col("_row.value").alias("value"))))
    return latest.select("_request.*", "_life", "_t", "_row").groupBy(*requests.columns).agg(best.alias("_b")) \
        .select(*requests.columns, F.col("_b.value").alias("_v"))


def lookup_results(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """HIT with the stored value when a live result of the request's short key exists at
    ``as_of`` (or at each request's own ts), else MISS."""
    # The keyed requests are written once: the lookup reads them more than once, and each
    # read would otherwise decode every body again.
    out = work_path(spark, "lookup_requests")
    R.with_keys(checked_requests(spark, data_dir).where(F.col("error").isNull())) \
        .select("request_id", "ref_key", "ts").write.parquet(out)
    reqs = spark.read.parquet(out)
    store = store_table(spark, data_dir)
    looked = _lookup_snapshot(reqs, store, _ts(as_of)) if as_of is not None else _lookup_each(reqs, store)
    hit = F.col("_v").isNotNull()
    return looked.select("request_id", F.col("ref_key").alias("key"),
                         F.when(hit, HIT).otherwise(MISS).alias("outcome"),
                         F.when(hit, SOURCE_FOR[HIT]).otherwise(SOURCE_FOR[MISS]).alias("source"),
                         F.col("_v").alias("value"))


def _first_request_answers(reqs: DataFrame, points: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """For each distinct ``key`` value: the stored value {"resultado": ...} answering its
    first request by ts, then request_id."""
    first = reqs.groupBy(key).agg(F.min(F.struct("ts", "request_id", *R.PARAM_COLUMNS)).alias("_f")).select(
        key, *[F.col(f"_f.{c}").alias(c) for c in R.PARAM_COLUMNS])
    ans = R.attach_answers(first, R.answer_params(points, zones, first))
    return ans.select(key, F.concat(F.lit('{"resultado": '), R.result_json(), F.lit("}")).alias("value"))


def refresh_store(store: DataFrame, reqs: DataFrame, points: DataFrame, zones: DataFrame, as_of: Column,
                  ttl_s: int, run_id: str) -> DataFrame:
    """The store plus one new row per short key of valid requests with no live result."""
    live = store.where(live_at(as_of) & ~is_error_value(F.col("value"))).select(F.col("key").alias("ref_key")).distinct()
    missing = reqs.join(live, "ref_key", "left_anti")
    fresh = _first_request_answers(missing, points, zones, "ref_key")
    new = fresh.select(F.col("ref_key").alias("key"), F.lit(run_id).alias("run_id"), "value",
                       as_of.alias("written_at"), F.timestamp_add("SECOND", F.lit(int(ttl_s)), as_of).alias("expires_at"))
    return store.unionByName(new)


def refresh_results(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, ttl_s: int = 300,
                    run_id: str = "refresh") -> DataFrame:
    """Write a new store snapshot with results for keys lacking a live one; return it.

    The keyed valid requests are written once first: the refresh reads them for the
    parameter tuples and again for the answer join, and each read would otherwise decode
    every body again."""
    out = work_path(spark, "store_snapshot")
    R.with_keys(checked_requests(spark, data_dir).where(F.col("error").isNull())) \
        .select("request_id", "ts", "ref_key", *R.PARAM_COLUMNS).write.parquet(f"{out}/requests")
    reqs = spark.read.parquet(f"{out}/requests")
    snap = refresh_store(store_table(spark, data_dir), reqs, footprint_points(spark, data_dir),
                         catalog(spark, data_dir), _ts(as_of), ttl_s, run_id)
    snap.write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


LIVE_CELL_S = 3600
_OPEN = 2 ** 62


def result_store_live_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each key's [written_at, expires_at) intervals that overlap or touch.

    A row starts a period when it begins after every earlier interval of its key has
    ended. The running maximum of ends is taken in two levels (per hourly cell of the
    start, then within a cell), so no window holds a whole hot key."""
    s = store_table(spark, data_dir).select(
        "key", to_micros(F.col("written_at")).alias("_w"),
        F.coalesce(to_micros(F.col("expires_at")), F.lit(_OPEN)).alias("_e"))
    s = s.withColumn("_cell", F.floor(F.col("_w") / (LIVE_CELL_S * US)))
    cells = s.groupBy("key", "_cell").agg(F.max("_e").alias("_ce"))
    wc = Window.partitionBy("key").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("key", "_cell", F.max("_ce").over(wc).alias("_before"))
    wi = Window.partitionBy("key", "_cell").orderBy("_w", "_e").rowsBetween(Window.unboundedPreceding, -1)
    rows = s.join(cells, ["key", "_cell"]).select(
        "key", "_cell", "_w", "_e", F.greatest(F.col("_before"), F.max("_e").over(wi)).alias("_prev"))
    rows = rows.withColumn("_start", (F.col("_prev").isNull() | (F.col("_w") > F.col("_prev"))).cast("int"))
    # Period number = starts up to this row: per-cell totals summed over earlier cells,
    # plus the running count inside the cell.
    totals = rows.groupBy("key", "_cell").agg(F.sum("_start").alias("_cs"))
    totals = totals.select("key", "_cell", F.coalesce(F.sum("_cs").over(wc), F.lit(0)).alias("_sb"))
    # A range frame: identical rows (peers) share one number whichever of them started.
    wr = Window.partitionBy("key", "_cell").orderBy("_w", "_e").rangeBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    numbered = rows.join(totals, ["key", "_cell"]).select(
        "key", "_w", "_e", (F.col("_sb") + F.sum("_start").over(wr)).alias("_pid"))
    per = numbered.groupBy("key", "_pid").agg(F.min("_w").alias("_from"), F.max("_e").alias("_to"),
                                              F.count(F.lit(1)).alias("writes"))
    return per.select("key", from_micros(F.col("_from")).alias("live_from"),
                      F.when(F.col("_to") < _OPEN, from_micros(F.col("_to"))).alias("live_to"), "writes")


def _minute_grid(runs: DataFrame) -> DataFrame:
    n = F.floor(micros_between(F.col("started_at"), F.col("ended_at")) / (60 * US))
    return runs.select("run_id", "cache_mb", "started_at", "ended_at",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(0)))).alias("_k")) \
        .where(F.timestamp_add("MINUTE", F.col("_k").cast("int"), F.col("started_at")) < F.col("ended_at"))


def _live_minutes(store: DataFrame, runs: DataFrame) -> DataFrame:
    """Each store row once per minute of its run's grid at which it is live (minute
    offsets k with written_at <= start + k min < expires_at, bounded by the run)."""
    r = broadcast_if_small(runs.select("run_id", "started_at", "ended_at"))
    s = store.join(r, "run_id")
    start_us = to_micros(F.col("started_at"))
    w = to_micros(F.col("written_at")) - start_us
    e = F.coalesce(to_micros(F.col("expires_at")), to_micros(F.col("ended_at")) + 60 * US) - start_us
    n = F.floor(micros_between(F.col("started_at"), F.col("ended_at")) / (60 * US))
    k_lo = F.greatest(F.ceil(w / F.lit(60 * US)), F.lit(0))
    k_hi = F.least(F.ceil(e / F.lit(60 * US)) - 1, n)
    rows = s.select("*", k_lo.alias("_lo"), k_hi.alias("_hi")).where(F.col("_hi") >= F.col("_lo"))
    return rows.select("*", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_k")) \
        .where(F.timestamp_add("MINUTE", F.col("_k").cast("int"), F.col("started_at")) < F.col("ended_at"))


def store_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = run_settings(spark, data_dir)
    store = store_table(spark, data_dir)
    live = _live_minutes(store, runs).groupBy("run_id", "_k").agg(F.count_distinct("key").alias("live_keys"))
    r = broadcast_if_small(runs.select("run_id", "started_at"))
    writes = store.join(r, "run_id").select(
        "run_id", F.floor((to_micros(F.col("written_at")) - to_micros(F.col("started_at"))) / F.lit(60 * US)).alias("_k")) \
        .groupBy("run_id", "_k").agg(F.count(F.lit(1)).alias("writes"))
    grid = _minute_grid(runs)
    return grid.join(live, ["run_id", "_k"], "left").join(writes, ["run_id", "_k"], "left").select(
        "run_id", F.timestamp_add("MINUTE", F.col("_k").cast("int"), F.col("started_at")).alias("minute"),
        F.coalesce("live_keys", F.lit(0)).cast("long").alias("live_keys"),
        F.coalesce("writes", F.lit(0)).cast("long").alias("writes"))


def store_live_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = run_settings(spark, data_dir)
    size = F.octet_length(F.col("key")) + F.octet_length(F.col("value"))
    live = _live_minutes(store_table(spark, data_dir), runs).groupBy("run_id", "_k").agg(
        F.count(F.lit(1)).alias("live_rows"), F.sum(size).alias("live_bytes"))
    grid = _minute_grid(runs)
    return grid.join(live, ["run_id", "_k"], "left").select(
        "run_id", F.timestamp_add("MINUTE", F.col("_k").cast("int"), F.col("started_at")).alias("minute"),
        F.col("cache_mb").cast("int").alias("cache_mb"),
        F.coalesce("live_rows", F.lit(0)).cast("long").alias("live_rows"),
        F.coalesce("live_bytes", F.lit(0)).cast("long").alias("live_bytes"))


AUDIT_FIELDS = {"Q1": ["count"], "Q2": ["n", "avg_area", "total_area"], "Q3": ["density"]}
STORE_KEY = r"^(Q[123]):([^:]*):conf=(.*)$"


def result_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Q1-Q3 results against answers recomputed from the current footprints."""
    zones = catalog(spark, data_dir)
    pairs = store_table(spark, data_dir).select("key", "value").distinct()
    parsed = pairs.select(
        "key", "value", F.regexp_extract("key", STORE_KEY, 1).alias("query_type"),
        F.regexp_extract("key", STORE_KEY, 2).alias("zone_id"),
        F.regexp_extract("key", STORE_KEY, 3).try_cast("double").alias("confidence_min"),
        F.try_parse_json(F.col("value")).alias("_v"))
    ids = broadcast_if_small(zones.select("zone_id"))
    ok = parsed.where((F.col("query_type") != "") & F.col("confidence_min").isNotNull()
                      & F.try_variant_get(F.col("_v"), "$.resultado", "variant").isNotNull()).join(ids, "zone_id")
    params = ok.select("query_type", "zone_id", F.lit(None).cast("string").alias("zone_id_b"), "confidence_min",
                       F.lit(None).cast("int").alias("bins"))
    fresh = R.answer_params(footprint_points(spark, data_dir), zones, params)
    j = R.attach_answers(ok.select("key", "value", "_v", *[F.col(c) for c in ["query_type", "zone_id"]],
                                   F.lit(None).cast("string").alias("zone_id_b"), "confidence_min",
                                   F.lit(None).cast("int").alias("bins")), fresh)
    items = []
    for qt, fields in AUDIT_FIELDS.items():
        for f in fields:
            items.append(F.when(F.col("query_type") == qt, F.struct(
                F.lit(f).alias("field"),
                F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.resultado.{f}", "variant")).alias("_type"),
                F.try_variant_get(F.col("_v"), f"$.resultado.{f}", "double").alias("stored"),
                F.col(f).cast("double").alias("fresh"))))
    rows = j.select("key", "value", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_f")) \
        .where(F.col("_f._type").isNotNull())
    s, fr = F.col("_f.stored"), F.col("_f.fresh")
    same = (s.isNull() & fr.isNull()) | F.coalesce(
        (s == fr) | (F.abs(s - fr) <= F.lit(1e-9) * F.greatest(F.abs(s), F.abs(fr))), F.lit(False))
    return rows.select("key", "value", "_f.field", s.alias("stored"), fr.alias("fresh"), same.alias("matches"))


# ---------------------------------------------------------------------------------------
# Replaying requests through a store.


def replay_labels(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Per distinct request: key (complete form), outcome HIT / MISS / ERROR and source.

    Valid requests of a run are taken in ts order, ties by request_id; a request opens a
    period of the run's lifetime when none covers its ts. The period scan runs on
    (run, key, ts) with the smallest request id of each time as that time's opener."""
    valid = _with_run_ttl(R.with_keys(checked.where(F.col("error").isNull())), runs, DEFAULT_TTL_S)
    starts = period_starts(valid, ["run_id", "key"], "ts", [F.col("ttl_s")])
    first_at = valid.groupBy("run_id", "key", to_micros(F.col("ts")).alias("_t")).agg(
        F.min("request_id").alias("_first"))
    openers = starts.where(F.col("_t") == F.col("_p0")).join(first_at, ["run_id", "key", "_t"]).select(
        F.col("_first").alias("request_id"), F.lit(True).alias("_opens"))
    labelled = valid.join(openers, "request_id", "left")
    outcome = F.when(F.col("_opens"), F.lit(MISS)).otherwise(F.lit(HIT))
    ok = labelled.select("request_id", "run_id", "ts", "key", *R.PARAM_COLUMNS, "ttl_s", outcome.alias("outcome"))
    bad = checked.where(F.col("error").isNotNull()).select(
        "request_id", "run_id", "ts", F.lit(None).cast("string").alias("key"), *R.PARAM_COLUMNS,
        F.lit(None).cast("int").alias("ttl_s"), F.lit("ERROR").alias("outcome"))
    out = ok.unionByName(bad)
    return out.withColumn("source", F.when(F.col("outcome") == HIT, SOURCE_FOR[HIT])
                          .when(F.col("outcome") == MISS, SOURCE_FOR[MISS]))


def write_replay(checked: DataFrame, runs: DataFrame, points: DataFrame, zones: DataFrame, out: str) -> DataFrame:
    """Label requests as ``replay_labels`` does, and write under ``out`` the labels, the store that
    the answered misses fill, and one log row per valid request. Returns the labels as written."""
    spark = checked.sparkSession
    replay_labels(checked, runs).write.parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    misses = labels.where(F.col("outcome") == MISS)
    ans = R.attach_answers(misses, R.answer_params(points, zones, misses.select(*R.PARAM_COLUMNS)))
    ans.select("key", "run_id", F.concat(F.lit('{"resultado": '), R.result_json(), F.lit("}")).alias("value"),
               F.col("ts").alias("written_at"),
               F.timestamp_add("SECOND", F.col("ttl_s"), F.col("ts")).alias("expires_at")).write.parquet(f"{out}/store")
    labels.where(F.col("outcome") != "ERROR").select(
        "ts", "run_id", "outcome", "key", F.lit(None).cast("double").alias("latency_ms"), "source") \
        .write.parquet(f"{out}/request_log")
    return labels


def cache_aside_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's requests through an initially empty store: label them, answer
    the misses, write the stored results and one log row per valid request, and return
    the labels. The decoded requests and the labels are each written once: the labels
    read the decoded table three times (period scan, openers, join), and the store and
    log are derived from the labels, so no body is parsed twice."""
    out = work_path(spark, "replay")
    checked_requests(spark, data_dir).write.parquet(f"{out}/checked")
    labels = write_replay(spark.read.parquet(f"{out}/checked"), run_settings(spark, data_dir),
                          footprint_points(spark, data_dir), catalog(spark, data_dir), out)
    return labels.select("request_id", "run_id", "key", "outcome", "source")


def wrong_reply_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests under the service's short keys, and count replies that were wrong.

    A short key leaves out the second zone and the number of bins, so a stored result can be
    returned for another question. Only hits whose complete key differs from that of the
    request that stored the result need their answers compared.
    """
    path = work_path(spark, "short_keys")
    known = _with_run_ttl(R.with_keys(valid_requests(spark, data_dir)), run_settings(spark, data_dir), DEFAULT_TTL_S)
    known.select("request_id", "run_id", "query_type", "ref_key", "key", "ts", "ttl_s", to_micros("ts").alias("_t")).write.parquet(path)
    requests, place = spark.read.parquet(path), ["run_id", "ref_key"]
    starts = period_starts(requests, place, "ts", [F.col("ttl_s")]).select(*place, "_t", "_p0")
    first = requests.groupBy(*place, F.col("_t").alias("_p0")).agg(F.min(F.struct("request_id", "key")).alias("stored"))
    replies = requests.join(starts, [*place, "_t"]).join(first, [*place, "_p0"])
    answers = answer_request_table(spark, data_dir).select("request_id", F.struct(*R.ANSWER_COLUMNS).alias("answer"))
    doubtful = replies.where(F.col("key") != F.col("stored.key")).select(
        "run_id", "query_type", "request_id", F.col("stored.request_id").alias("stored_id"))
    given = answers.select(F.col("request_id").alias("stored_id"), F.col("answer").alias("given"))
    wrong = doubtful.join(answers, "request_id").join(given, "stored_id").where(~F.col("answer").eqNullSafe(F.col("given")))
    kinds = ["run_id", "query_type"]
    totals = replies.groupBy(*kinds).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("request_id") != F.col("stored.request_id")).alias("hits"))
    n = F.coalesce("wrong_hits", F.lit(0))
    return totals.join(wrong.groupBy(*kinds).agg(F.count(F.lit(1)).alias("wrong_hits")), kinds, "left").select(
        *kinds, "requests", "hits", n.alias("wrong_hits"), (n / F.col("requests")).alias("wrong_share"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return.

_LOG_TTL = """
lg AS (SELECT l.*, epoch_us(l.ts) AS t, e.ttl_s::BIGINT * 1000000 AS life
       FROM request_log l JOIN experiments e USING (run_id))"""

MISS_BREAKDOWN_SQL = f"""
WITH {_LOG_TTL},
m AS (
    SELECT run_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM lg o WHERE o.run_id = x.run_id AND o.key = x.key AND o.t < x.t)
                THEN 'cold'
                WHEN EXISTS (SELECT 1 FROM lg o WHERE o.run_id = x.run_id AND o.key = x.key AND o.outcome = 'MISS'
                             AND o.t > x.t - x.life AND o.t < x.t) THEN 'within_ttl'
                ELSE 'expired' END AS l
    FROM lg x WHERE outcome = 'MISS'
)
SELECT run_id, CAST(count(*) AS BIGINT) AS misses, CAST(count(*) FILTER (WHERE l = 'cold') AS BIGINT) AS cold,
       CAST(count(*) FILTER (WHERE l = 'expired') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE l = 'within_ttl') AS BIGINT) AS within_ttl
FROM m GROUP BY run_id
"""

ORPHAN_HITS_SQL = f"""
WITH {_LOG_TTL}
SELECT ts, run_id, key, CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms
FROM lg x
WHERE outcome = 'HIT'
  AND NOT EXISTS (SELECT 1 FROM lg o WHERE o.run_id = x.run_id AND o.key = x.key AND o.outcome = 'MISS'
                  AND o.t >= x.t - x.life AND o.t <= x.t)
"""

REUSE_GAP_HISTOGRAM_SQL = """
WITH g AS (
    SELECT run_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY run_id, key ORDER BY ts))) / 1e6 AS gap
    FROM request_log
),
b AS (SELECT * FROM (VALUES (0.0, 1.0), (1.0, 10.0), (10.0, 30.0), (30.0, 60.0), (60.0, 300.0), (300.0, 3600.0),
                            (3600.0, NULL)) v(gap_lo, gap_hi)),
runs AS (SELECT DISTINCT run_id FROM request_log)
SELECT r.run_id, b.gap_lo::DOUBLE AS gap_lo, b.gap_hi::DOUBLE AS gap_hi,
       CAST((SELECT count(*) FROM g WHERE g.run_id = r.run_id AND g.gap >= b.gap_lo
             AND (b.gap_hi IS NULL OR g.gap < b.gap_hi)) AS BIGINT) AS gaps
FROM runs r, b
"""

_LIVE_AT = "written_at <= {t} AND (expires_at IS NULL OR {t} < expires_at)"
_NOT_ERROR = "NOT coalesce(json_valid(value) AND json_exists(CASE WHEN json_valid(value) THEN value END, '$.error'), false)"

PRUNE_RESULTS_SQL = f"""
SELECT key, arg_min(run_id, o) AS run_id, arg_min(value, o) AS value, arg_min(written_at, o) AS written_at,
       arg_min(expires_at, o) AS expires_at
FROM (SELECT *, (-epoch_us(written_at), value, coalesce(-epoch_us(expires_at), -9223372036854775807)) AS o
      FROM result_store
      WHERE {_LIVE_AT.format(t="TIMESTAMP '2026-03-09 10:00:00'")} AND {_NOT_ERROR})
GROUP BY key
"""

RESULT_STORE_LIVE_PERIODS_SQL = """
WITH s AS (
    SELECT key, written_at AS w, coalesce(expires_at, TIMESTAMP '9999-01-01') AS e,
           max(coalesce(expires_at, TIMESTAMP '9999-01-01')) OVER (PARTITION BY key ORDER BY written_at,
               coalesce(expires_at, TIMESTAMP '9999-01-01') ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM result_store
),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR w > prev THEN 1 ELSE 0 END)
                    OVER (PARTITION BY key ORDER BY w, e RANGE UNBOUNDED PRECEDING) AS pid FROM s)
SELECT key, min(w) AS live_from, CASE WHEN max(e) = TIMESTAMP '9999-01-01' THEN NULL ELSE max(e) END AS live_to,
       CAST(count(*) AS BIGINT) AS writes
FROM n GROUP BY key, pid
"""

_MINUTES = """
mins AS (
    SELECT run_id, cache_mb, started_at + INTERVAL (k) MINUTE AS minute
    FROM experiments, range(0, 100000) r(k)
    WHERE started_at + INTERVAL (k) MINUTE < ended_at
)"""

STORE_OCCUPANCY_SQL = f"""
WITH {_MINUTES}
SELECT m.run_id, m.minute,
       CAST((SELECT count(DISTINCT key) FROM result_store s WHERE s.run_id = m.run_id
             AND {_LIVE_AT.format(t="m.minute")}) AS BIGINT) AS live_keys,
       CAST((SELECT count(*) FROM result_store s WHERE s.run_id = m.run_id AND s.written_at >= m.minute
             AND s.written_at < m.minute + INTERVAL 1 MINUTE) AS BIGINT) AS writes
FROM mins m
"""

STORE_LIVE_BYTES_SQL = f"""
WITH {_MINUTES}
SELECT m.run_id, m.minute, m.cache_mb::INTEGER AS cache_mb,
       CAST((SELECT count(*) FROM result_store s WHERE s.run_id = m.run_id
             AND {_LIVE_AT.format(t="m.minute")}) AS BIGINT) AS live_rows,
       CAST(coalesce((SELECT sum(octet_length(encode(key)) + octet_length(encode(value))) FROM result_store s
             WHERE s.run_id = m.run_id AND {_LIVE_AT.format(t="m.minute")}), 0) AS BIGINT) AS live_bytes
FROM mins m
"""

LOOKUP_RESULTS_SQL = f"""
WITH {CHECKED_CTE},
k AS (SELECT request_id, ts, query_type || ':' || zone_id || ':conf=' || conf_sent AS ref_key
      FROM checked WHERE error IS NULL),
hit AS (
    SELECT k.request_id, arg_min(s.value, (-epoch_us(s.written_at), s.value)) AS value
    FROM k JOIN result_store s ON s.key = k.ref_key AND s.written_at <= k.ts
                               AND (s.expires_at IS NULL OR k.ts < s.expires_at)
    WHERE {_NOT_ERROR.replace("value", "s.value")}
    GROUP BY k.request_id
)
SELECT k.request_id, k.ref_key AS key, CASE WHEN h.value IS NULL THEN 'MISS' ELSE 'HIT' END AS outcome,
       CASE WHEN h.value IS NULL THEN 'generador_respuestas' ELSE 'cache' END AS source, h.value
FROM k LEFT JOIN hit h USING (request_id)
"""

MEMORY_NEEDED_SQL = """
WITH RECURSIVE events AS (
    SELECT DISTINCT run_id, key, epoch_us(ts) AS t, ttl_s * 1000000 AS life
    FROM request_log JOIN experiments USING (run_id)
),
periods AS (
    SELECT run_id, key, min(t) AS t, life FROM events GROUP BY run_id, key, life
    UNION ALL
    SELECT run_id, key, nxt, life FROM (
        SELECT p.run_id, p.key, p.life,
               (SELECT min(e.t) FROM events e WHERE e.run_id = p.run_id AND e.key = p.key AND e.t >= p.t + p.life) AS nxt
        FROM periods p)
    WHERE nxt IS NOT NULL
),
sized AS (
    SELECT run_id, t, t + life AS until,
           CASE split_part(key, ':', 1) WHEN 'Q1' THEN 50000 WHEN 'Q4' THEN 50000 WHEN 'Q2' THEN 100000
                WHEN 'Q3' THEN 100000 WHEN 'Q5' THEN 300000 ELSE 100 END AS bytes
    FROM periods
),
steps AS (
    SELECT run_id, t, sum(bytes) AS bytes, sum(n) AS n
    FROM (SELECT run_id, t, bytes, 1 AS n FROM sized UNION ALL SELECT run_id, until, -bytes, -1 FROM sized)
    GROUP BY run_id, t
),
held AS (
    SELECT run_id, t, sum(bytes) OVER w AS bytes, sum(n) OVER w AS n
    FROM steps WINDOW w AS (PARTITION BY run_id ORDER BY t)
)
SELECT run_id, cap_bytes, CAST(max(bytes) AS BIGINT) AS peak_bytes, make_timestamp(min(t) FILTER (bytes = top)) AS peak_at,
       CAST(arg_min(n, t) FILTER (bytes = top) AS BIGINT) AS peak_results,
       make_timestamp(min(t) FILTER (bytes > cap_bytes)) AS full_at
FROM (SELECT *, max(bytes) OVER (PARTITION BY run_id) AS top FROM held)
JOIN (SELECT run_id, CAST(cache_mb AS BIGINT) * 1048576 AS cap_bytes FROM experiments) USING (run_id)
GROUP BY run_id, cap_bytes
"""

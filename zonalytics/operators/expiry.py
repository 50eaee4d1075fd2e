"""Fixed-lifetime result periods: per key, the first event opens a period [t, t + ttl),
later events inside it are reuses, and the first event at or after its end opens the
next one. Reuses never extend a period, so neither ``lag`` nor session windows give it:
the recurrence depends on where the previous period started.

The recurrence is exact and sequential per key, so it runs as an ordered scan: events are
first collapsed to (key, timestamp) with their count (map-side, so repeated rows and bursts
cost nothing in the shuffle), hash-partitioned by key and sorted, and a pandas function
walks each partition batch by batch, carrying the end of the open period per lifetime.
Memory per task is one Arrow batch plus that carried state. Within a key the scan jumps from
opener to opener with a binary search, so its Python work grows with the periods.

A key with very many events is cut into cells of a few lifetimes each, which different
tasks scan. What happens in a cell depends on one number, the end of the period that is open
when the cell begins. So each cell is first reduced to a successor table: for every such
end that matters, the end of the period that is open when the cell is over. Following these
tables from cell to cell gives each cell its starting point, and then all are scanned at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from zonalytics.functions.columns import from_micros, to_micros


# Lifetime in seconds of results of a run that the run table doesn't know.
DEFAULT_TTL_S = 300
# Events above which a key is scanned in cells.
LARGE_KEY = 1_000_000
# Length of a cell, in lifetimes (the longest, if there are several).
CELL_LIFETIMES = 4
# Before every event time: the end of no period, and the time of the row that starts a cell.
NEVER = -(1 << 62)


def _segments(pdf: pd.DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and end of each run of rows that agree in ``columns``, and these columns."""
    arrays = [pdf[c].to_numpy() for c in columns]
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for values in arrays:
        change[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(change)
    return starts, np.append(starts[1:], len(pdf)), arrays


def _scan(keys: Sequence[str], n_ttl: int):
    """Label sorted events with the start of their period. A row at ``NEVER`` starts a cell;
    its ``_ttl`` columns hold the ends of the periods open by then."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, until = None, [NEVER] * n_ttl
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            starts, ends, arrays = _segments(pdf, [*keys, "_cell"])
            out = np.empty((n_ttl, len(pdf)), dtype=np.int64)
            ttl = np.stack([pdf[f"_ttl{j}"].to_numpy(dtype=np.int64) for j in range(n_ttl)])
            for s, e in zip(starts.tolist(), ends.tolist()):
                key = tuple(a[s] for a in arrays)
                if s or carry_key != key:
                    until = [NEVER] * n_ttl
                carry_key = key
                if ts[s] == NEVER:
                    until, s = ttl[:, s].tolist(), s + 1
                if s == e:
                    continue
                seg = ts[s:e]
                for j in range(n_ttl):
                    life = int(ttl[j, s])
                    i = int(np.searchsorted(seg, until[j], side="left"))
                    out[j, s:s + i] = until[j] - life
                    nxt = np.searchsorted(seg, seg + life, side="left")
                    while i < len(seg):
                        k = int(nxt[i])
                        out[j, s + i:s + k] = seg[i]
                        until[j] = int(seg[i]) + life
                        i = k
            res = pdf[list(keys) + ["_t", "_n"]].copy()
            for j in range(n_ttl):
                res[f"_p{j}"] = out[j]
            yield res[ts != NEVER]
    return run


def _successors(times: np.ndarray, life: int, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Successor table of the sorted ``times`` of a cell that begins at ``begin``.

    A period open until ``u`` when the cell begins leaves one open until ``ends[i]`` behind,
    where ``upto[i]`` is the first of its kind at or after ``u``. Later than all: still ``u``.
    """
    # The last opener in the cell, if the first is times[i]: follow the next openers in doubling steps.
    opener = np.searchsorted(times, times + life, side="left")
    last = np.where(opener < len(times), opener, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    # A period that was open before the cell ends within a lifetime of its beginning.
    reach = int(np.searchsorted(times, begin + life, side="left")) + 1
    upto, ends = times[:reach], times[last[:reach]] + life
    final = np.append(ends[1:] != ends[:-1], True)
    return upto[final], ends[final]


def _then(table: tuple[np.ndarray, np.ndarray], part: tuple[np.ndarray, np.ndarray],
          limit: int) -> tuple[np.ndarray, np.ndarray]:
    """One successor table for what ``table`` and then ``part`` do to a period open until ``limit`` at most."""
    (upto, ends), (part_upto, part_ends) = table, part
    at = np.searchsorted(part_upto, ends, side="left")
    ends = np.where(at < len(part_upto), part_ends[np.minimum(at, len(part_upto) - 1)], ends)
    # Periods that outlast all events before the part enter it as they are.
    new = 0 if len(upto) and upto[-1] >= limit else int(np.searchsorted(part_upto, limit, side="left")) + 1
    upto, ends = np.append(upto, part_upto[:new]), np.append(ends, part_ends[:new])
    final = np.append(ends[1:] != ends[:-1], True)
    return upto[final], ends[final]


def _tables(keys: Sequence[str], n_ttl: int, rows_held: int = 1 << 22):
    """Successor tables of cells, whose events may come in several batches.

    A table above ``rows_held`` rows leaves as a part of its cell; the next part follows it."""
    none = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, part, begin, held = None, 0, 0, [none] * n_ttl

        def table() -> pd.DataFrame:
            sizes = [len(upto) for upto, _ in held]
            res = pd.DataFrame({k: [v] * sum(sizes) for k, v in zip([*keys, "_cell"], cell)})
            res["_part"], res["_life"] = part, np.repeat(np.arange(n_ttl), sizes)
            res["_upto"], res["_until"] = (np.concatenate(x) for x in zip(*held))
            return res

        for pdf in batches:
            if len(pdf) == 0:
                continue
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            starts, ends, arrays = _segments(pdf, [*keys, "_cell"])
            lives = [pdf[f"_ttl{j}"].to_numpy(dtype=np.int64) for j in range(n_ttl)]
            for s, e in zip(starts.tolist(), ends.tolist()):
                now = tuple(a[s] for a in arrays)
                if now != cell or max(len(upto) for upto, _ in held) > rows_held:
                    if cell is not None:
                        yield table()
                    part, begin, held = part + 1 if now == cell else 0, int(ts[s]), [none] * n_ttl
                    cell = now
                held = [_then(h, _successors(ts[s:e], int(life[s]), int(ts[s])), begin + int(life[s]))
                        for h, life in zip(held, lives)]
        if cell is not None:
            yield table()
    return run


def _follow(keys: Sequence[str], n_ttl: int):
    """Walk the successor tables of each key in order; gives the row that starts each cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = cell = table = None
        until, entered = [NEVER] * n_ttl, NEVER
        for pdf in batches:
            if len(pdf) == 0:
                continue
            starts, ends, arrays = _segments(pdf, [*keys, "_cell", "_part", "_life"])
            upto, after = pdf["_upto"].to_numpy(), pdf["_until"].to_numpy()
            rows, found = [], []
            for s, e in zip(starts.tolist(), ends.tolist()):
                *key, at, _, j = now = tuple(a[s] for a in arrays)
                if key != carry_key:
                    carry_key, cell, until = key, None, [NEVER] * n_ttl
                if at != cell:
                    cell = at
                    rows.append(s)
                    found.append(list(until))
                if now != table:  # else the rest of a table that the last batch began
                    table, entered = now, until[j]
                i = s + int(np.searchsorted(upto[s:e], entered, side="left"))
                if i < e and until[j] == entered:
                    until[j] = int(after[i])
            res = pdf[[*keys, "_cell"]].take(rows).reset_index(drop=True)
            res["_t"], res["_n"] = NEVER, 0
            for j in range(n_ttl):
                res[f"_ttl{j}"] = np.array([u[j] for u in found], dtype=np.int64)
            yield res
    return run


def period_starts(events: DataFrame, keys: Sequence[str], ts: str, ttl_seconds: Sequence,
                  weight: str | None = None, large: int | None = LARGE_KEY) -> DataFrame:
    """Per distinct (keys, ts): ``_t`` (ts in microseconds), ``_n`` (rows at that time,
    or the sum of ``weight`` when events are already collapsed) and, for each lifetime
    j, ``_p{j}``: the start (microseconds) of the period holding those rows. A lifetime
    is a number of seconds or a column that is constant within a key (such as a per-run
    setting). Keys with more than ``large`` rows are scanned in cells by many
    tasks; None scans every key in one, which suits small batches.
    """
    keys = list(keys)
    if any(isinstance(t, (int, float)) and t <= 0 for t in ttl_seconds):
        raise ValueError(f"lifetimes must be positive, not {list(ttl_seconds)}")
    n_ttl = len(ttl_seconds)
    ttl_cols = [F.lit(round(t * 1_000_000)) if isinstance(t, (int, float)) else (t * 1_000_000).cast("long")
                for t in ttl_seconds]
    lives = [f"_ttl{j}" for j in range(n_ttl)]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    collapsed = events.select(*keys, to_micros(F.col(ts)).alias("_t"), w.alias("_w"),
                              *[c.cast("long").alias(n) for c, n in zip(ttl_cols, lives)])
    agg = collapsed.groupBy(*keys, "_t").agg(F.sum("_w").alias("_n"), *[F.max(n).alias(n) for n in lives])
    names = [StructField(k, agg.schema[k].dataType) for k in keys]
    longs = lambda *cols: [StructField(c, LongType()) for c in cols]
    row = [*keys, "_cell", "_t", "_n", *lives]
    if large is None:
        rows = agg.withColumn("_cell", F.lit(0).cast("long")).select(*row)
    else:
        # At most one row for each ``large`` events, so small enough for every task.
        hot = collapsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > large).select(F.struct(*keys).alias("_hot"))
        length = F.lit(CELL_LIFETIMES) * (F.greatest(*lives) if n_ttl > 1 else F.col(lives[0]))
        marked = agg.join(F.broadcast(hot), F.struct(*keys) == F.col("_hot"), "left").withColumn(
            "_cell", F.when(F.col("_hot").isNotNull(), F.floor(F.col("_t") / length)).otherwise(0).cast("long"))
        cells = marked.where(F.col("_hot").isNotNull()).select(*row).repartition(*keys, "_cell").sortWithinPartitions(*keys, "_cell", "_t")
        tables = cells.mapInPandas(_tables(keys, n_ttl), StructType(
            [*names, *longs("_cell", "_part"), StructField("_life", IntegerType()), *longs("_upto", "_until")]))
        entries = tables.repartition(*keys).sortWithinPartitions(*keys, "_cell", "_part", "_life", "_upto").mapInPandas(
            _follow(keys, n_ttl), StructType([*names, *longs("_cell", "_t", "_n", *lives)]))
        rows = marked.select(*row).union(entries.select(*row))
    schema = StructType([*names, *longs("_t", "_n", *[f"_p{j}" for j in range(n_ttl)])])
    ordered = rows.repartition(*keys, "_cell").sortWithinPartitions(*keys, "_cell", "_t")
    return ordered.mapInPandas(_scan(keys, n_ttl), schema)


def ttl_periods(events: DataFrame, keys: Sequence[str], ts: str, ttl_s: int, large: int | None = LARGE_KEY) -> DataFrame:
    """One row per period: keys, period_start, period_end and events (rows in it)."""
    starts = period_starts(events, keys, ts, [ttl_s], large=large)
    per = starts.groupBy(*keys, "_p0").agg(F.sum("_n").cast("long").alias("events"))
    return per.select(*keys, from_micros(F.col("_p0")).alias("period_start"),
                      from_micros(F.col("_p0") + F.lit(round(ttl_s * 1_000_000))).alias("period_end"), "events")

"""Removing long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

PASSAGE = 400
#: Bytes whose hashes pick the place that stands for a passage.
ANCHOR = 128
#: Passages that start within so many bytes are hashed at once; longer texts take several steps.
STRETCH = 1 << 20
#: Pieces compared in one task, and different pieces with one anchor that still go to one task.
PIECES_PER_TASK = 10_000

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class PrefixHash:
    """Polynomial hash of any stretch of ``data`` from two prefix sums, modulo 2**64."""

    powers = _powers(BASE, 1 << 12)
    inverses = _powers(pow(BASE, -1, 1 << 64), 1 << 12)

    def __init__(self, data: np.ndarray) -> None:
        if len(data) >= len(PrefixHash.powers):
            size = 1 << (len(data) + 1).bit_length()
            PrefixHash.powers = _powers(BASE, size)
            PrefixHash.inverses = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverses[start]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def text_pieces(data: np.ndarray, passage: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of a text's passages into pieces that repeat where the text repeats.

    Neighbouring passages form a piece while the smallest hash of ``anchor`` bytes inside them
    stays the same. Gives for each piece that hash, the hash of all bytes its passages cover,
    its first and last start, and whether a passage may repeat within the piece.
    """
    hashes = PrefixHash(data)
    starts = np.arange(len(data) - anchor + 1)
    grams = hashes.of(starts, starts + anchor)
    width, lowest, done = passage - anchor + 1, grams, 1
    while 2 * done <= width:
        lowest, done = np.minimum(lowest[:-done], lowest[done:]), 2 * done
    if done < width:
        lowest = np.minimum(lowest[: done - width], lowest[width - done :])
    same = lowest[1:] == lowest[:-1]
    cuts = np.flatnonzero(~same) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(lowest) - 1]])
    again = np.concatenate([same & (grams[: len(same)] == lowest[:-1]), [False]])
    return lowest[first], hashes.of(first, last + passage), first, last, np.logical_or.reduceat(again, first)


def _pieces(texts: DataFrame, passage: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                for at in range(0, len(data) - passage + 1, STRETCH):
                    anchors, whole, first, last, again = text_pieces(data[at : at + STRETCH + passage - 1], passage, anchor)
                    parts.append((anchors.view(np.int64), whole.view(np.int64), first + at, last + at, again))
                    rows.append(np.full(len(first), row))
            if parts:
                ids = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(ids), batch.column(1).take(ids), *columns],
                    names=["a", "b", "anchor", "whole", "first", "last", "again"],
                )

    return texts.mapInArrow(cut, "a long, b long, anchor long, whole long, first long, last long, again boolean")


def _starts(lengths: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """For joined pieces of these lengths: where passages start, and in which piece."""
    counts = lengths - passage + 1
    piece = np.repeat(np.arange(len(lengths)), counts)
    before = np.cumsum(lengths) - lengths
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + before[piece], piece


def repeated_starts(parts: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of passages that occur twice in ``parts``, and the part each is in.

    Sorts the suffixes that start a passage by the hash of their first ``passage`` bytes, with
    a merge sort, so that equal ones become neighbours. Runs of neighbours are then compared
    byte by byte, which rules out collisions.
    """
    joined = b"".join(parts)
    starts, piece = _starts(np.array([len(p) for p in parts]), passage)
    hashes = PrefixHash(np.frombuffer(joined, dtype=np.uint8)).of(starts, starts + passage)
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    partner = np.full(len(starts), -1)
    partner[order[equal + 1]] = starts[order[equal]]
    partner[order[equal]] = starts[order[equal + 1]]
    found = np.flatnonzero(partner >= 0)
    if not len(found):
        return found, found
    breaks = (np.diff(starts[found]) != 1) | (np.diff(partner[found]) != 1)
    good = np.ones(len(found), dtype=bool)
    bounds = np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(found)]])
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        here, there, size = starts[found[low]], partner[found[low]], high - low + passage - 1
        if joined[here : here + size] != joined[there : there + size]:
            good[low:high] = [
                joined[h : h + passage] == joined[t : t + passage]
                for h, t in zip(starts[found[low:high]].tolist(), partner[found[low:high]].tolist())
            ]
    found = found[good]
    first = np.cumsum([0, *(len(p) for p in parts)])
    return starts[found] - first[piece[found]], piece[found]


RANGE = "a long, b long, low long, high long"


def _compared(parts: DataFrame, passage: int) -> DataFrame:
    """Byte ranges that repeat among pieces with the same anchor, many anchors to a task."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        start, piece = repeated_starts(table["data"].to_pylist(), passage)
        cuts = np.flatnonzero((np.diff(start) != 1) | (np.diff(piece) != 0)) + 1
        heads, tails = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(start)]]) - 1
        if not len(start):
            heads = tails = np.empty(0, dtype=np.int64)
        rows = pa.array(piece[heads])
        first = table["first"].to_numpy()[piece[heads]]
        return pa.table(
            {
                "a": table["a"].take(rows),
                "b": table["b"].take(rows),
                "low": pa.array(first + start[heads], pa.int64()),
                "high": pa.array(first + start[tails] + passage, pa.int64()),
            }
        )

    tasks = 1 + parts.count() // PIECES_PER_TASK
    return parts.groupBy(F.pmod("anchor", F.lit(tasks)).alias("task")).applyInArrow(compare, RANGE)


def _counted(parts: DataFrame, passage: int) -> DataFrame:
    """The same for anchors with very many pieces: each passage is a row, counted by its hash."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                data = some.column(3).to_pylist()
                start, piece = _starts(np.array([len(d) for d in data]), passage)
                hashes = PrefixHash(np.frombuffer(b"".join(data), dtype=np.uint8)).of(start, start + passage)
                before = np.cumsum([0, *(len(d) for d in data)])[piece]
                low = some.column(2).to_numpy()[piece] + start - before
                rows = pa.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(rows), some.column(1).take(rows), pa.array(low), some.column(4).take(rows), pa.array(hashes.view(np.int64))],
                    names=["a", "b", "low", "anchor", "hash"],
                )

    passages = parts.select("a", "b", "first", "data", "anchor").mapInArrow(
        spread, "a long, b long, low long, anchor long, hash long"
    )
    several = passages.groupBy("anchor", "hash").count().where("count > 1").select("anchor", "hash")
    return passages.join(several, ["anchor", "hash"], "left_semi").select("a", "b", "low", (F.col("low") + passage).alias("high"))


def _merged(ranges: Column) -> Column:
    """Sorted, overlapping or touching ranges as maximal ones."""

    def step(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["low"].alias("low"), F.greatest(last["high"], part["high"]).alias("high"))
        return F.when(
            (F.size(done) > 0) & (part["low"] <= last["high"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)),
        ).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<struct<low: long, high: long>>"), step)


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    passage: int = PASSAGE,
    anchor: int = ANCHOR,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Remove every byte covered by a ``passage``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; a string may repeat in the same text and overlap itself, and all
    are judged on the input. Returns one row per row of ``docs``: ``id_col``, ``data`` (the
    bytes of the whole text), ``removed`` (maximal ranges, ``low`` and ``high``) and ``kept``
    (the remaining bytes). Null texts count as empty; repeated rows are copies of each other.

    Passages are compared only where repeats are possible. Each stands under the smallest
    hash of ``anchor`` bytes in it, which equal passages share, and neighbours under the same
    hash form a piece. Pieces whose bytes all repeat are settled by counting. The bytes of the
    others are sorted, by bounded numbers of pieces to a task; an anchor with more different
    pieces than ``pieces_per_task`` has its passages counted one by one across tasks instead.
    """
    data = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col).alias("a"), F.xxhash64(data).alias("b"), data.alias("data")
    )
    pieces = stored(_pieces(texts.select("a", "b", "data"), passage, anchor), "pieces")
    place = F.struct("a", "b", "first", "last")
    kinds = pieces.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.max("again").alias("again"), F.min(place).alias("one")
    )
    anchors = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum("times").alias("all"), F.max("again").alias("any")
    )
    kinds = stored(
        kinds.drop("again").join(anchors.where("all > 1 OR any"), "anchor").select("anchor", "whole", "times", "kinds", "one"),
        "piece-kinds",
    )
    settled = (
        pieces.join(kinds.where("times > 1"), ["anchor", "whole"], "left_semi")
        .select("a", "b", F.col("first").alias("low"), (F.col("last") + passage).alias("high"))
    )
    open_pieces = kinds.where("kinds > 1 OR times = 1").select("anchor", "kinds", "one.*")
    wanted = open_pieces.groupBy("a", "b").agg(F.collect_list(F.struct("anchor", "kinds", "first", "last")).alias("places"))
    parts = stored(
        texts.select("a", "b", "data")
        .join(wanted, ["a", "b"])
        .dropDuplicates(["a", "b"])
        .select("a", "b", "data", F.explode("places").alias("at"))
        .select("a", "b", "at.*", F.substring("data", F.col("at.first").cast("int") + 1, (F.col("at.last") - F.col("at.first")).cast("int") + passage).alias("data")),
        "piece-bytes",
    )
    ranges = (
        settled.union(_compared(parts.where(F.col("kinds") <= pieces_per_task), passage))
        .union(_counted(parts.where(F.col("kinds") > pieces_per_task), passage))
        .groupBy("a", "b")
        .agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    )
    none = F.array().cast("array<struct<low: long, high: long>>")
    removed = texts.join(ranges, ["a", "b"], "left").select(
        F.col("id").alias(id_col), "data", F.when(F.col("ranges").isNull(), none).otherwise(_merged(F.col("ranges"))).alias("removed")
    )

    def keep(state: Column, part: Column) -> Column:
        gap = F.substring("data", (state["at"] + 1).cast("int"), (part["low"] - state["at"]).cast("int"))
        return F.struct(part["high"].alias("at"), F.concat(state["kept"], gap).alias("kept"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
    kept = F.aggregate(
        "removed", start, keep, lambda s: F.concat(s["kept"], F.substring("data", (s["at"] + 1).cast("int"), F.octet_length("data")))
    )
    return removed.withColumn("kept", F.when(F.size("removed") > 0, kept).otherwise(F.col("data")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose when passages of 400 bytes may occur only once."""
    lengths = F.transform("removed", lambda r: r["high"] - r["low"])
    return without_repeats(read_table(spark, data_dir, "documents", ("doc_id", "text"))).select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Packing whole documents into few sequences under several limits at once."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonalytics.llm.byte_tokens import byte_tokenizer
from zonalytics.sources.tables import read_table

END_OF_DOCUMENT = 2
#: Sequences' worth of pieces that a task packs at a time.
WINDOW_SEQUENCES = 2048
ID_BYTES = 4


def best_fit(loads: np.ndarray, limits: np.ndarray, weights: np.ndarray, measure: str = "norm") -> np.ndarray:
    """The bin of each load, when each goes where it fits best; bins are numbered from 0.

    ``loads`` (items by resources) are taken by falling weighted size. An item may enter a bin
    only if every resource has room. Among those bins, ``norm`` takes the one whose weighted
    rest after the item is shortest, ``dot`` the one whose weighted rest has the smallest dot
    product with the item; the older bin wins a tie. An item that fits nowhere opens a bin,
    even if it breaks a limit by itself.
    """
    scaled = loads / limits
    order = np.lexsort((np.arange(len(loads)), -(scaled * scaled) @ weights))
    rest = np.empty((len(loads), len(limits)))
    free = np.empty((len(loads), len(limits)), dtype=np.int64)
    number = np.empty(len(loads), dtype=np.int64)
    bins = np.empty(len(loads), dtype=np.int64)
    opened = used = 0
    for item in order.tolist():
        load, size = loads[item], scaled[item]
        fits = np.flatnonzero((free[:used] >= load).all(axis=1))
        if len(fits):
            left = rest[fits]
            if measure == "dot":
                score = left @ (size * weights)
            else:
                left = left - size
                score = (left * left) @ weights
            at = int(fits[score.argmin()])
        else:
            at, used = used, used + 1
            rest[at], free[at], number[at] = 1.0, limits, opened
            opened += 1
        bins[item] = number[at]
        rest[at] -= size
        free[at] -= load
        if (free[at] <= 0).any():  # full: the last open bin takes its place
            used -= 1
            rest[at], free[at], number[at] = rest[used], free[used], number[used]
    return bins


class WindowPacker:
    """Packs a stream of pieces; gives (piece, sequence, offset), piece[-1] being its ids."""

    def __init__(self, capacity: int, max_documents: int | None, max_attention: int | None, measure: str) -> None:
        # A sequence can't hold more pieces than tokens, nor cost more than one full piece.
        self.limits = np.array([capacity, max_documents or capacity, max_attention or capacity**2], dtype=np.int64)
        self.binding = np.array([True, max_documents is not None, max_attention is not None])
        self.measure = measure
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.sequence = 0

    def add(self, piece: tuple) -> Iterator[tuple]:
        length = len(piece[-1]) // ID_BYTES
        if length == self.limits[0]:
            yield piece, self.sequence, 0
            self.sequence += 1
            return
        self.waiting.append(piece)
        self.tokens += length
        if self.tokens >= WINDOW_SEQUENCES * self.limits[0]:
            yield from self._pack(last=False)

    def finish(self) -> Iterator[tuple]:
        if self.waiting:
            yield from self._pack(last=True)

    def _pack(self, last: bool) -> Iterator[tuple]:
        """Pack what waits. Unless it is the last time, only the fuller half of the bins leaves."""
        lengths = np.array([len(p[-1]) // ID_BYTES for p in self.waiting], dtype=np.int64)
        loads = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1)
        weights = self.binding * (loads / self.limits).mean(axis=0)  # scarce resources count more
        bins = best_fit(loads, self.limits, weights, self.measure)
        filled = np.bincount(bins, weights=lengths)
        leaving = np.ones(len(filled), dtype=bool)
        if not last:
            leaving[np.argsort(-filled, kind="stable")[(len(filled) + 1) // 2 :]] = False
        staying, before, offset = [], -1, 0
        for at in np.argsort(bins, kind="stable").tolist():
            if not leaving[bins[at]]:
                staying.append(self.waiting[at])
                continue
            if bins[at] != before:
                before, offset = bins[at], 0
                self.sequence += 1
            yield self.waiting[at], self.sequence - 1, offset
            offset += int(lengths[at])
        self.waiting = staying
        self.tokens = sum(len(p[-1]) // ID_BYTES for p in staying)


PIECE_FIELDS = (
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
)


def fit_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    max_documents: int | None = None,
    max_attention: int | None = None,
    measure: str = "norm",
) -> DataFrame:
    """Tokenise documents and pack them whole into few sequences of at most ``capacity`` tokens.

    A sequence has three capacities: tokens, pieces (``max_documents``) and attention cost
    (``max_attention``, the sum of squared piece lengths, as pieces don't attend to each
    other). Without the last two, only tokens bind. Pieces are placed by ``best_fit``.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (place
    in the sequence, without gaps). Only documents above ``capacity`` are cut; all their pieces
    but the first are full. A piece that breaks a limit by itself has a sequence of its own.

    Each partition packs its own documents while they stream by, ``WINDOW_SEQUENCES`` at a
    time; half-filled sequences wait for the next window. So nothing is shuffled, and a task
    holds a bounded number of tokens besides one document. A null or empty text is its closing
    id 2 alone. Null ids and repeated rows are packed like any other, and an empty table gives
    no rows. The tokenizer file must be readable at ``tokenizer_path`` on every executor.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    if measure not in ("norm", "dot"):
        raise ValueError(f"measure must be norm or dot, not {measure}")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *PIECE_FIELDS])
    closing = np.array([END_OF_DOCUMENT], dtype="<u4")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer_path, special=True).encode
        packer = WindowPacker(capacity, max_documents, max_attention, measure)
        first_sequence = TaskContext.get().partitionId() << 40

        def table(placed: list[tuple]) -> pa.RecordBatch:
            pieces, sequences, offsets = zip(*placed)
            ids, numbers, starts, tokens = zip(*pieces)
            columns = [
                pa.array(ids, type=id_arrow),
                pa.array(numbers, type=pa.int32()),
                pa.array(starts, type=pa.int64()),
                pa.array(tokens, type=pa.binary()),
                pa.array([first_sequence + s for s in sequences], type=pa.int64()),
                pa.array(offsets, type=pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        placed, id_arrow = [], None
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.concatenate([encode(text.as_py() or ""), closing])
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    for piece in packer.add((key, number, start, tokens[start:end].astype("<u4").tobytes())):
                        placed.append(piece)
                        if len(placed) > 2000:
                            yield table(placed)
                            placed = []
        for piece in packer.finish():
            placed.append(piece)
            if len(placed) > 2000:
                yield table(placed)
                placed = []
        if placed:
            yield table(placed)

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return packed.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def fitted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens; ids as their length and checksum.

    ``TOKENIZER_DIR`` names the folder of the byte-level tokenizer ``byte_bpe_50k.json``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = fit_documents(read_table(spark, data_dir, "documents", ("doc_id", "text")), path)
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )

"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from zonalytics.sources.tables import read_table

END_OF_DOCUMENT = 2
#: Words whose ids a task remembers, some 200 bytes each; at the limit it starts afresh.
REMEMBERED_WORDS = 400_000
#: Sequences' worth of documents that wait in a task so that lengths can be combined.
WAITING_SEQUENCES = 64
ID_BYTES = 4


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of text between ASCII white space.

    For tokenizers that drop white space and ignore case, so that every word stands alone.
    Special tokens written in a text, in exactly their case, are cut out first.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: np.array([i], dtype="<u4").tobytes() for text, i in special.items()}
        self.cut = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.tokenizer.encode_special_tokens = True  # what is left of them is plain text
        self.marks = {mark: self._encode(mark) for mark in (b".", b",")}

    def _encode(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        mark = word[-1:]
        if mark in self.marks and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self.marks[mark]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        ids, at = [], 0
        for found in self.cut.finditer(text):
            ids += [self._plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*ids, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.encode("utf-8", "replace").lower().split()])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def best_filling(lengths: dict[int, int], space: int) -> list[int]:
    """Lengths, each at most as often as it is there, whose sum comes closest to ``space``.

    Bit ``s`` of ``sums`` says that some choice adds up to ``s``. Counts enter as 1, 2, 4, ...
    copies at once. The sums before each step are kept, to find the choice by going back.
    """
    within = (1 << (space + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in lengths if n <= space), reverse=True):
        left, copies = min(lengths[length], space // length), 1
        while left and not sums >> space:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & within
            left, copies = left - copies, copies * 2
    total, chosen = sums.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


class Packer:
    """Packs a stream of documents; gives pieces (document, start, ids, sequence, offset)."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.waiting: dict[int, list[tuple[object, int, bytes]]] = {}
        self.tokens = 0
        self.sequence = 0

    def _put(self, document: object, start: int, ids: bytes) -> None:
        if ids:
            self.waiting.setdefault(len(ids) // ID_BYTES, []).append((document, start, ids))
            self.tokens += len(ids) // ID_BYTES

    def _take(self, length: int) -> tuple[object, int, bytes]:
        same = self.waiting[length]
        piece = same.pop()
        if not same:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _sequence(self, capacity: int) -> Iterator[tuple]:
        """Fill one sequence exactly; a document is cut only if no choice of whole ones fits."""
        longest = max(self.waiting)
        chosen = [self._take(longest)] if longest <= capacity else []
        space = capacity - (longest if chosen else 0)
        whole = best_filling({n: len(same) for n, same in self.waiting.items()}, space) if space else []
        chosen += [self._take(n) for n in whole]
        space -= sum(whole)
        if space:
            document, start, ids = self._take(min(n for n in self.waiting if n > space))
            chosen.append((document, start, ids[: space * ID_BYTES]))
            self._put(document, start + space, ids[space * ID_BYTES :])
        offset = 0
        for document, start, ids in chosen:
            yield document, start, ids, self.sequence, offset
            offset += len(ids) // ID_BYTES
        self.sequence += 1

    def add(self, document: object, ids: bytes) -> Iterator[tuple]:
        size = self.capacity * ID_BYTES
        whole = len(ids) // size * size
        for at in range(0, whole, size):
            yield document, at // ID_BYTES, ids[at : at + size], self.sequence, 0
            self.sequence += 1
        self._put(document, whole // ID_BYTES, ids[whole:])
        if self.tokens > 2 * WAITING_SEQUENCES * self.capacity:
            while self.tokens > WAITING_SEQUENCES * self.capacity:
                yield from self._sequence(self.capacity)

    def finish(self) -> Iterator[tuple]:
        """Full sequences, then ones whose lengths are falling powers of two."""
        while self.tokens:
            yield from self._sequence(min(self.capacity, 1 << self.tokens.bit_length() - 1))


PIECE_FIELDS = (
    T.StructField("start", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096
) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (of the whole document, with its
    closing id 2), ``sequence_id`` and ``offset`` (place in the sequence). Pieces of a
    sequence follow each other without a gap. ``capacity`` must be a power of two.

    Each sequence starts with the longest waiting document; a subset-sum over the lengths of
    the others finds the whole documents that leave the least slack. Remaining slack is
    closed by cutting one document. What is left at the end of a partition goes into
    sequences of 2048, 1024, ... tokens, which need no padding either.

    Every partition packs its own documents while they stream by, so nothing is shuffled and
    a task holds the documents of at most ``2 * WAITING_SEQUENCES`` sequences. A null or
    empty text is its closing id alone. Null ids and repeated rows are packed like any other.
    The tokenizer file must be readable at ``tokenizer_path`` on every executor.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), *PIECE_FIELDS])
    closing = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(tokenizer_path), Packer(capacity)
        first_sequence = TaskContext.get().partitionId() << 40

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            documents, starts, ids, sequences, offsets = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([d[0] for d in documents], type=id_arrow),
                    pa.array(starts, type=pa.int64()),
                    pa.array(ids, type=pa.binary()),
                    pa.array([d[1] for d in documents], type=pa.int64()),
                    pa.array([first_sequence + s for s in sequences], type=pa.int64()),
                    pa.array(offsets, type=pa.int64()),
                ],
                names=schema.names,
            )

        pieces, id_arrow = [], None
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + closing
                pieces += packer.add((key, len(ids) // ID_BYTES), ids)
                if len(pieces) > 2000:
                    yield table(pieces)
                    pieces = []
        pieces += packer.finish()
        if pieces:
            yield table(pieces)
        words.clear()  # the worker lives on and may do other work next

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return packed.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; ids as their length and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents", ("doc_id", "text")), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

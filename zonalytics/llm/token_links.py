"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from zonalytics.llm.byte_tokens import byte_tokenizer
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

#: Most frequent pairs whose counts each task holds; the counts of all others are joined.
FREQUENT_PAIRS = 2_000_000
#: Links that are expanded at once within a text.
LINKS_AT_ONCE = 1 << 20
#: Linked pairs that a task gathers before it adds them up.
PAIRS_AT_ONCE = 1 << 21

MEASURES = "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string"


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, with the sum of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


class Aligner:
    """Cuts a text where tokens of both tokenizers end, and links the tokens between two cuts.

    A linked pair of ids is written as one key: ``a * b_size + b``.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a = byte_tokenizer(a_path, special=False)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.b_size = self.b.vocab_size()
        a_bytes = [self.a.bytes_of.get(i, b"") for i in range(max(self.a.bytes_of) + 1)]
        self.b_bytes = [self._piece(i) for i in range(self.b_size)]
        self.a_lengths = np.array([len(x) for x in a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        # Each id as text, followed by a comma or by what closes its side of a group.
        self.labels = [f"{i}{end}" for end in ",|" for i in range(len(a_bytes))]
        self.labels += [f"{i}{end}" for end in ",;" for i in range(self.b_size)]
        self.a_size = len(a_bytes)
        self.key_type = np.dtype("<u4" if self.a_size * self.b_size < 1 << 32 else "<u8")

    def _piece(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray] | None:
        """Tokens of both, groups, links, the groups as text, and the distinct pairs with their links.

        None if the second tokenizer changes the text, so that bytes can't be compared.
        """
        a, b = self.a.encode(f" {text}").astype(np.int64), self.b.encode(text)
        if b"".join([self.b_bytes[i] for i in b]) != f" {text}".encode():
            return None
        b = np.array(b, dtype=np.int64)
        a_ends, b_ends = self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum()
        a_cut = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_cut = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_last, b_last = np.flatnonzero(a_cut), np.flatnonzero(b_cut)
        a_count, b_count = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        pairs, links = self._links(a, b, a_last + 1, b_last + 1, a_count, b_count)
        return len(a), len(b), len(a_last), int(a_count @ b_count), self._groups(a, b, a_cut, b_cut), pairs, links

    def _groups(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of the first tokenizer first."""
        labels = np.empty(len(a) + len(b), dtype=np.int64)
        a_group, b_group = a_cut.cumsum() - a_cut, b_cut.cumsum() - b_cut
        b_before = np.searchsorted(b_group, a_group)
        a_before = np.searchsorted(a_group, b_group, side="right")
        labels[np.arange(len(a)) + b_before] = a + a_cut * self.a_size
        labels[np.arange(len(b)) + a_before] = b + b_cut * self.b_size + 2 * self.a_size
        return "".join([self.labels[i] for i in labels.tolist()])[:-1]

    def _links(self, a, b, a_end, b_end, a_count, b_count) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs of a text and how often each is linked."""
        found = [], []
        per_group = a_count * b_count
        if per_group.max() > LINKS_AT_ONCE:  # huge groups: count their ids before pairing them
            for g in np.flatnonzero(per_group > LINKS_AT_ONCE).tolist():
                ids, times = np.unique(a[a_end[g] - a_count[g] : a_end[g]], return_counts=True)
                others, other_times = np.unique(b[b_end[g] - b_count[g] : b_end[g]], return_counts=True)
                for i, n in zip(ids.tolist(), times.tolist()):
                    found[0].append(i * self.b_size + others)
                    found[1].append(n * other_times)
            rest = per_group <= LINKS_AT_ONCE
            a_end, b_end, a_count, b_count, per_group = (x[rest] for x in (a_end, b_end, a_count, b_count, per_group))
        until = per_group.cumsum()
        start = 0
        while start < len(until):
            stop = max(start + 1, int(np.searchsorted(until, (until[start - 1] if start else 0) + LINKS_AT_ONCE, "right")))
            n = per_group[start:stop]
            group = np.repeat(np.arange(start, stop), n)
            link = np.arange(len(group)) - np.repeat(n.cumsum() - n, n)
            of_a, of_b = np.divmod(link, b_count[group])
            keys = a[(a_end - a_count)[group] + of_a] * self.b_size + b[(b_end - b_count)[group] + of_b]
            keys, times = np.unique(keys, return_counts=True)
            found[0].append(keys)
            found[1].append(times)
            start = stop
        if len(found[0]) == 1:
            return found[0][0], found[1][0]
        return summed(np.concatenate(found[0]), np.concatenate(found[1]))


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of binary values, one after another, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind), np.array([len(v) // kind.itemsize for v in values], dtype=np.int64)


def aligned_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align each text of ``texts`` (text, copies); texts that can't be aligned have no row."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(a_path, b_path)
        for batch in batches:
            rows = []
            for text, copies in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                found = known.align(text)
                if found:
                    *counts, groups, pairs, links = found
                    encoded = text.encode()
                    rows.append(
                        (
                            hashlib.sha256(encoded).digest(),
                            copies,
                            *counts,
                            hashlib.sha256(groups.encode()).hexdigest(),
                            pairs.astype(known.key_type).tobytes(),
                            links.astype("<u4").tobytes(),
                        )
                    )
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]
    types = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]
    return texts.select("text", "copies").mapInArrow(align, f"{MEASURES}, pairs binary, links binary")


def pair_documents(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """In how many documents each pair is linked: (pair, documents).

    A text counts as often as it has copies. Tasks add up their own pairs first.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(a_path, b_path).key_type
        held = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
        gathered = 0

        def total() -> tuple[np.ndarray, np.ndarray]:
            return summed(*(np.concatenate(part) for part in zip(*held)))

        def table(pairs: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

        for batch in batches:
            pairs, sizes = _flat(batch.column(1), kind)
            held.append((pairs.astype(np.int64), np.repeat(batch.column(0).to_numpy(), sizes)))
            gathered += len(pairs)
            if gathered > PAIRS_AT_ONCE:
                held = [total()]
                gathered = 0
                if len(held[0][0]) > PAIRS_AT_ONCE:
                    yield table(*held[0])
                    held = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
        yield table(*total())

    parts = aligned.select("copies", "pairs").mapInArrow(count, "pair long, documents long")
    return parts.groupBy("pair").agg(F.sum("documents").alias("documents"))


def _rated(spark: SparkSession, aligned: DataFrame, counts: DataFrame, a_path: str, b_path: str, frequent: int) -> DataFrame:
    """Per text: ``n_best`` and ``count_sum``."""
    b_size = SentencePieceProcessor(model_file=b_path).vocab_size()
    of_a = F.floor(F.col("pair") / F.lit(b_size)).cast("long").alias("a")
    top = counts.groupBy(of_a).agg(F.max("documents").alias("best"))  # as many rows as ids, at most
    best = top.toPandas()
    known = counts.orderBy(F.desc("documents"), "pair").limit(frequent).toPandas().sort_values("pair")
    highest = np.zeros(int(best["a"].max()) + 1 if len(best) else 1, dtype=np.int64)
    highest[best["a"].to_numpy(dtype=np.int64)] = best["best"]
    keys, documents = (np.concatenate([[-1], known[c].to_numpy(np.int64)]) for c in ("pair", "documents"))
    table = spark.sparkContext.broadcast((keys, documents, highest))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(a_path, b_path).key_type
        keys, documents, highest = table.value
        for batch in batches:
            pairs, sizes = _flat(batch.column(1), kind)
            links = _flat(batch.column(2), np.dtype("<u4"))[0].astype(np.int64)
            pairs = pairs.astype(np.int64)
            at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            found = keys[at] == pairs
            count = np.where(found, documents[at], 0)
            is_best = count == highest[pairs // b_size]
            row = np.repeat(np.arange(len(sizes)), sizes)
            until = np.concatenate([[0], sizes.cumsum()])
            sums = [np.concatenate([[0], x.cumsum()]) for x in (links * is_best, links * count)]
            rare = np.bincount(row[~found], minlength=len(sizes)).cumsum()
            rare = pa.array(np.concatenate([[0], rare]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(s[until[1:]] - s[until[:-1]]) for s in sums],
                    pa.ListArray.from_arrays(rare, pa.array(pairs[~found])),
                    pa.ListArray.from_arrays(rare, pa.array(links[~found])),
                ],
                names=["text_key", "n_best", "count_sum", "rare", "rare_links"],
            )

    schema = "text_key binary, n_best long, count_sum long, rare array<long>, rare_links array<long>"
    rated = stored(aligned.select("text_key", "pairs", "links").mapInArrow(rate, schema), "rated-texts")
    rare = rated.where(F.size("rare") > 0).select("text_key", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_links").alias("links"))))
    rare = (
        rare.join(counts, "pair")
        .join(F.broadcast(top), of_a == F.col("a"))
        .select(
            "text_key",
            F.when(F.col("documents") == F.col("best"), F.col("links")).otherwise(0).alias("n_best"),
            (F.col("links") * F.col("documents")).alias("count_sum"),
        )
    )
    both = rated.select("text_key", "n_best", "count_sum").union(rare)
    return both.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def linked_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = FREQUENT_PAIRS,
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers: measures of each document, and counts of each id pair.

    ``a_path`` is a byte-level tokenizer file, ``b_path`` a SentencePiece model that puts a
    space before a text. Byte offsets where tokens of both end cut a text into groups, and all
    pairs of tokens within a group are linked.

    The first table has one row per row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links to a partner that no other partner of the first
    id beats), ``count_sum`` (the pairs' counts, added over the links) and ``groups_sha256``.
    Null and empty texts, and texts that the second tokenizer changes, have zeros and ''.
    Null ids and repeated rows are rows like any other. The second table is (a, b, documents):
    in how many documents, copies included, the two ids are linked.

    Texts are grouped in full, so each distinct one is tokenised once and counts as often as it
    occurs. Measures go back to the documents by the texts' SHA-256. Counts of the ``frequent``
    most frequent pairs are sent to every task; all other pairs are joined to theirs.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(aligned_texts(texts, a_path, b_path), "aligned-texts")
    counts = stored(pair_documents(aligned, a_path, b_path), "token-pairs")
    rated = _rated(spark, aligned, counts, a_path, b_path, frequent)
    measured = aligned.drop("copies", "pairs", "links").join(rated, "text_key")
    # Rows without a text have no partner; keys of their own keep them from meeting in one task.
    key = F.when(F.col("text") != "", F.unhex(F.sha2("text", 256))).otherwise(F.encode(F.xxhash64("id").cast("string"), "utf-8"))
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    found = docs.select("id", key.alias("text_key")).join(measured, "text_key", "left")
    found = found.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups", F.lit("")).alias("groups_sha256"))
    b_size = SentencePieceProcessor(model_file=b_path).vocab_size()
    pairs = counts.select(F.floor(F.col("pair") / F.lit(b_size)).alias("a"), (F.col("pair") % b_size).alias("b"), "documents")
    return found, pairs


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` match in every document.

    ``TOKENIZER_DIR`` names the folder of both files.
    """
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return linked_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]

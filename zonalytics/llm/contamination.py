"""Finding passages of a benchmark inside documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.tables import stored
from zonalytics.llm.words import words_of
from zonalytics.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which fingerprints of texts this similar may differ; texts with a similarity of 0.8
#: differ in 10 bits on average.
RADIUS = 23
BLOCKS = 8
#: Benchmark text that tasks hold at once; a larger benchmark is searched for part by part.
PART_BYTES = 16 << 20
#: Windows fingerprinted at once.
WINDOWS = 2000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    ones = 2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1]
    return np.packbits(ones, axis=1).view(">u8").ravel().astype(np.uint64)


class BenchmarkIndex:
    """Benchmark items by size, with their fingerprints in blocks."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.places: dict[bytes, int] = {}
        self.sizes: dict[int, list[tuple[object, Counter]]] = defaultdict(list)
        prints: dict[int, list[int]] = defaultdict(list)
        known = []
        for key, text in items:
            words = words_of(text)
            if len(words) >= SHINGLE:
                at = np.array([self.places.setdefault(w, len(self.places) + 1) for w in words])
                shingles = self._shingles(at)
                known.append(shingles)
                self.sizes[len(shingles)].append((key, Counter(shingles.tolist())))
                prints[len(shingles)].append(_fingerprints(shingles[None, :])[0])
        self.known = np.unique(np.concatenate(known)) if known else np.empty(0, dtype=np.uint64)
        self.prints = {size: np.array(p, dtype=np.uint64) for size, p in prints.items()}
        self.blocks = {size: self._block_index(p) for size, p in self.prints.items()}

    @staticmethod
    def _shingles(at: np.ndarray) -> np.ndarray:
        """Hashes of word shingles, from the numbers of the words."""
        size = len(at) - SHINGLE + 1
        total = np.zeros(size, dtype=np.uint64)
        for n in range(SHINGLE):
            total = total * np.uint64(0x9E3779B97F4A7C15) + at[n : n + size].astype(np.uint64)
        return _mixed(total)

    @staticmethod
    def _block_index(prints: np.ndarray) -> list[dict[int, set[int]]]:
        """For each block of eight bits, the items near each value of it.

        Of two fingerprints within the radius, some block differs in at most radius / blocks bits.
        """
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(8), n)]
        index: list[dict[int, set[int]]] = [defaultdict(set) for _ in range(BLOCKS)]
        for item, value in enumerate(prints.tolist()):
            for block in range(BLOCKS):
                for flip in flips:
                    index[block][value >> 8 * block & 255 ^ flip].add(item)
        return index

    def _candidates(self, size: int, value: int) -> set[int]:
        near = set().union(*(self.blocks[size][b].get(value >> 8 * b & 255, ()) for b in range(BLOCKS)))
        return {n for n in near if (int(self.prints[size][n]) ^ value).bit_count() <= RADIUS}

    def matches(self, text: str) -> dict[object, tuple[float, int, int]]:
        """Items found in a text: similarity, first word and number of words of the best window."""
        words = words_of(text)
        if len(words) < SHINGLE:
            return {}
        place = self.places.get
        # Words that are in no item get numbers too: with one hash for all their shingles,
        # the fingerprint of a changed item would lean to one side.
        others = defaultdict(count(len(self.places) + 1).__next__)
        shingles = self._shingles(np.array([place(w) or others[w] for w in words], dtype=np.int64))
        shared = np.zeros(len(shingles) + 1, dtype=np.int64)
        if len(self.known):
            shared[1:] = self.known[np.searchsorted(self.known[:-1], shingles)] == shingles
        if not shared.any():
            return {}
        shared = shared.cumsum()
        found: dict[object, tuple[float, int, int]] = {}
        for size, items in self.sizes.items():
            width = min(size, len(shingles))
            # Windows with fewer benchmark shingles than this cannot reach the similarity.
            least = ceil(SIMILARITY / (1 + SIMILARITY) * (size + width) - 1e-9)
            starts = np.flatnonzero(shared[width:] - shared[:-width] >= least)
            for at in range(0, len(starts), WINDOWS):
                some = starts[at : at + WINDOWS]
                windows = shingles[some[:, None] + np.arange(width)]
                for start, window, value in zip(some.tolist(), windows, _fingerprints(windows).tolist()):
                    for item in self._candidates(size, value):
                        key, counts = items[item]
                        both = (counts & Counter(window.tolist())).total()
                        similarity = both / (size + width - both)
                        if similarity >= SIMILARITY and similarity > found.get(key, (0.0,))[0]:
                            found[key] = (similarity, start, width + SHINGLE - 1)
        return found


def benchmark_parts(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> Iterator[tuple[BenchmarkIndex, list[object]]]:
    """The benchmark as indexes of about ``PART_BYTES`` of text each.

    Items are numbered within their part, so that repeated and missing ids stay apart; the list
    holds the id of each.
    """
    items = benchmark.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text", "key"), F.lit(parts)) == part).collect()
        yield BenchmarkIndex([(n, row["text"]) for n, row in enumerate(rows)]), [row["key"] for row in rows]


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item.

    Columns: ``id_col``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the
    best window. Documents without a match have no row, nor have null texts; repeated rows
    and repeated items are each reported. Case and ASCII punctuation don't count.

    A window as long as the item slides over the whole text; a text shorter than the item is
    one window. Its SimHash over five-word shingles finds the items within ``RADIUS`` bits
    through an index of blocks, and the share of common shingles, each weighted by how often
    it occurs, decides: 0.8 or more. Windows that lack the benchmark shingles to get there
    aren't fingerprinted. Items of fewer than five words have no shingle and are never found.

    Tasks hold one part of the benchmark at a time, of bounded size, and search all documents.
    """
    spark, found = docs.sparkSession, None
    key_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"id {key_type}, item_id {item_type}, similarity double, first_word long, n_words long"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    for part in benchmark_parts(benchmark):
        shared = spark.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, ids = shared.value
            for batch in batches:
                out = [
                    (n, ids[item], *match)
                    for n, text in enumerate(batch.column(1))
                    for item, match in index.matches(text.as_py()).items()
                ]
                if out:
                    row, items, *rest = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(items), *map(pa.array, rest)],
                        names=["id", "item_id", "similarity", "first_word", "n_words"],
                    )

        matches = rows.mapInArrow(search, schema)
        found = matches if found is None else found.union(matches)
    return found.withColumnRenamed("id", id_col)


def contaminated(spark: SparkSession, benchmark: DataFrame, text: Column) -> Column:
    """Whether a text contains any benchmark item; null does not."""
    parts = [spark.sparkContext.broadcast(part) for part in benchmark_parts(benchmark)]

    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t) and any(p.value.matches(t) for p in parts) for t in texts], dtype=bool)

    return of(text)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; null texts contain none.

    A benchmark of several parts is searched for one part after another, and what each leaves is
    written before the next, so tasks never hold more than ``PART_BYTES`` of it.
    """
    spark, waiting = docs.sparkSession, False
    for index, _ in benchmark_parts(benchmark):
        if waiting:
            docs = stored(docs, "benchmark-part")
        docs, waiting = docs.where(~_contains_any(spark.sparkContext.broadcast(index), F.col(text_col))), True
    return docs


def _contains_any(shared: Broadcast[BenchmarkIndex], text: Column) -> Column:
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and shared.value.matches(t)) for t in texts], dtype=bool)

    return found(text)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return benchmark_passages(docs, read_table(spark, data_dir, "benchmark", ("item_id", "text")))

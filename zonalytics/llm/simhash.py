"""Near-duplicate documents by 64-bit SimHash, found through Golay codewords."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.components import connected_components
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

HASH_SEED = 42

#: The Golay code's generator, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, as bits.
GENERATOR = 0b101011100011
#: First bit and width of each fingerprint segment; 23 bits at most, the length of a codeword.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle, len(words)))]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in zip(*shifted)])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text, shingle: int = 3):
    """Column with the SimHash of a text column as a signed long; null counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t or "", shingle) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, read as polynomials over GF(2), by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _errors() -> np.ndarray:
    """For each remainder, the one pattern of three or fewer wrong bits that leaves it."""
    patterns = np.array(
        [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], dtype=np.int64
    )
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainders(patterns)] = patterns
    return table


ERRORS = _errors()
FLIPS = np.array([0, *(1 << b for b in range(23))], dtype=np.int64)


def codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[_remainders(words)]) >> 11


def _keys(prints: np.ndarray, near_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: row numbers and keys.

    For each two segments, one gives the codewords nearest to it and to its one-bit
    neighbours, the other only its own nearest codeword.
    """
    parts = [prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
    parts = [p.astype(np.int64) for p in parts]
    own = [codeword(p) for p in parts]
    near = [np.sort(codeword(p[:, None] ^ FLIPS), axis=1) for p in parts]
    rows, keys = [], []
    for n, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        wide, single = (i, j) if near_first else (j, i)
        fresh = np.ones(near[wide].shape, dtype=bool)
        fresh[:, 1:] = near[wide][:, 1:] != near[wide][:, :-1]
        row, at = np.nonzero(fresh)
        first, second = near[wide][row, at], own[single][row]
        if not near_first:
            first, second = second, first
        rows.append(row)
        keys.append(n << 24 | first << 12 | second)
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(classes: DataFrame, near_first: bool) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, key = _keys(batch.column("print").to_numpy(zero_copy_only=False), near_first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), *(batch.column(c).take(pa.array(row)) for c in ("print", "first"))],
                    names=["key", "print", "first"],
                )

    return classes.select("print", "first").mapInArrow(add, "key long, print long, first long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in ``max_distance`` bits or fewer.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id reachable over links (itself included). Ids are
    integers. Null texts count as empty, and empty texts share fingerprint zero. Rows with a
    null id get the group of their fingerprint; repeated rows stay repeated.

    Equal fingerprints are one class from the start, so copies are never paired. Classes
    meet through codewords of the Golay code, in which every 23-bit word has exactly one
    codeword within three bits. Of the three segments of two fingerprints that differ in
    three bits, two differ in one bit at most. For such a segment, the codeword nearest to
    one side is also nearest to the other side or to one of its one-bit neighbours. Joining
    on the codewords of two segments therefore misses no link; the bit distance is then
    checked exactly.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3, the distance the keys guarantee")
    prints = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(F.col(text_col), shingle).alias("print")),
        "fingerprints",
    )
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "classes")
    left = _with_keys(classes, True).alias("a")
    right = _with_keys(classes, False).alias("b")
    links = left.join(
        right,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.print") != F.col("b.print"))
        & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_distance),
    ).select(F.col("a.first").alias("a"), F.col("b.first").alias("b"))
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, data_dir, "documents", ("doc_id", "text")))

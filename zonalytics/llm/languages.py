"""Language identification by mixture proportions over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled texts a language's n-gram counts are taken from, about.
TEXTS_PER_LANGUAGE = 2000
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Odd multipliers that spread three code points over the buckets.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
ROUNDS = 12
#: Log-likelihood that a further language must add, in units of the log of the n-grams.
PENALTY = 4.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's lower-case letter trigrams, word ends included, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return np.empty(0, dtype=np.int64), np.empty(0)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    points = np.where(letters, points, 32)[keep].astype(np.uint64)
    points = np.concatenate([[np.uint64(32)], points, [np.uint64(32)]])
    mixed = points[:-2] * SPREAD[0] + points[1:-1] * SPREAD[1] + points[2:] * SPREAD[2]
    counts = np.bincount((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float64)


class LanguageModel:
    """Probability of each trigram bucket in each language."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        self.languages = sorted(counts)
        table = np.array([counts[name] for name in self.languages]).reshape(-1, BUCKETS) + 0.5
        self.chances = (table / table.sum(axis=1, keepdims=True)).astype(np.float32)

    @staticmethod
    def _proportions(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Expectation-maximisation of the languages' shares, and the log-likelihood."""
        shares = np.full(len(chances), 1 / len(chances))
        for _ in range(ROUNDS):
            total = shares @ chances
            shares = shares * (chances @ (counts / total)) / counts.sum()
        return shares, float(counts @ np.log(shares @ chances))

    def mixture(self, text: str) -> dict[str, float]:
        """Shares of the languages a text is written in, largest first; empty without letters.

        Languages enter in the order of their shares in the full mixture, for as long as each
        adds more log-likelihood than the penalty.
        """
        found, counts = trigram_counts(text)
        if not len(found) or not self.languages:
            return {}
        chances = self.chances[:, found].astype(np.float64)
        order = np.argsort(-self._proportions(chances, counts)[0], kind="stable")
        alone = np.log(chances) @ counts
        order = np.concatenate([[alone.argmax()], order[order != alone.argmax()]])
        best, likelihood = np.ones(1), alone.max()
        for n in range(2, len(order) + 1):
            shares, more = self._proportions(chances[order[:n]], counts)
            if more - likelihood <= PENALTY * np.log(counts.sum() + 1):
                break
            best, likelihood = shares, more
        return {self.languages[order[i]]: float(best[i]) for i in np.argsort(-best, kind="stable")}


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn trigram counts from about ``texts_per_language`` different texts of each language.

    The sample is drawn by a hash of the id, so it is the same on every run. Rows without
    text or language are left out. Only the summed counts, one table per language, reach
    the driver.
    """
    labelled = docs.select(F.xxhash64(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = labelled.where(F.pmod("id", F.lit(1 << 30)) < F.get(F.array(share), F.lit(0))[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, counts = trigram_counts(text.as_py())
                sums.setdefault(lang, np.zeros(BUCKETS))[found] += counts
        for lang, counts in sums.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(counts[found])],
                names=["lang", "bucket", "n"],
            )

    texts = drawn.select("lang", "text").distinct()
    summed = texts.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    tables = {lang: np.zeros(BUCKETS) for lang in sizes}
    for row in summed.groupBy("lang").agg(F.collect_list("bucket").alias("at"), F.collect_list("n").alias("n")).collect():
        tables[row["lang"]][row["at"]] = row["n"]
    return LanguageModel(tables)


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Main language of a text, ``lang``, and its share of it, ``score``, as a struct.

    A null text and one without letters are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [next(iter(shared.value.mixture(t or "").items()), (UNDETERMINED, 0.0)) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    return of(text)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; null has none."""

    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return of(text)


def _held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_language_model(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.where(~_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text", "lang"))
    found = docs.select("doc_id", _held_out().alias("held_out"), language(spark, document_language_model(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.least("found.score", F.lit(1.0)).alias("score"))

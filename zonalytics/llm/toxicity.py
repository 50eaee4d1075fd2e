"""Severity of toxic language by ordinal regression on the words of a text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.words import words_of
from zonalytics.sources.tables import read_table

#: Labelled texts that the weights are fitted on, about.
FITTED_ON = 10_000
#: Words with a weight: those whose texts differ most in severity from the others.
WORDS = 1000
#: Standard errors that such a difference must have at least; smaller ones are chance.
APART = 5.0
STEPS = 400
SHRINK = 1e-4


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SeverityModel:
    """Cumulative-link model: one weight per word, one threshold between two grades."""

    def __init__(self, grades: list[int], words: list[bytes]) -> None:
        self.grades, self.places = np.array(grades, dtype=float), {w: n for n, w in enumerate(words)}
        self.weights, self.thresholds = np.zeros(len(words)), np.zeros(max(0, len(grades) - 1))

    def row(self, text: str) -> list[int]:
        return sorted({self.places[w] for w in words_of(text) if w in self.places})

    def fit(self, texts: list[str], graded: list[int]) -> None:
        """Maximise the likelihood of the grades over weights and ordered thresholds (Adam).

        A text is above a threshold with the chance logistic(score - threshold).
        """
        seen = np.zeros((len(texts), len(self.places)), dtype=np.float32)
        for n, text in enumerate(texts):
            seen[n, self.row(text)] = 1
        grade = np.searchsorted(self.grades, graded)
        count = len(self.thresholds)
        above = np.array([np.clip((grade > k).mean(), 1e-3, 1 - 1e-3) for k in range(count)])
        start = -np.log(above / (1 - above))
        # Ordered by construction: the first threshold, then the logs of the distances.
        state = np.concatenate([self.weights, start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
        first, second = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, STEPS + 1):
            weights, free = state[: len(self.weights)], state[len(self.weights) :]
            cuts = np.concatenate([free[:1], free[:1] + np.cumsum(np.exp(free[1:]))])
            score = seen @ weights
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            over, under = _logistic(score - edges[grade]), _logistic(score - edges[grade + 1])
            by_score = under + over - 1  # derivative of the negative log-likelihood by the score
            inner = np.maximum(over - under, 1e-9)
            by_cut = np.zeros(count)
            np.add.at(by_cut, grade[grade > 0] - 1, (over * (1 - over) / inner)[grade > 0])
            np.subtract.at(by_cut, grade[grade < count], (under * (1 - under) / inner)[grade < count])
            tail = np.cumsum(by_cut[::-1])[::-1]
            slope = np.concatenate([by_score @ seen / len(texts) + SHRINK * weights, tail[:1] / len(texts), tail[1:] * np.exp(free[1:]) / len(texts)])
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            state -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        free = state[len(self.weights) :]
        self.weights = state[: len(self.weights)]
        self.thresholds = np.concatenate([free[:1], free[:1] + np.cumsum(np.exp(free[1:]))])

    def predict(self, text: str) -> tuple[int | None, float | None]:
        """Most likely grade and expected severity; nulls if there was nothing to learn from."""
        if not len(self.grades):
            return None, None
        above = _logistic(self.weights[self.row(text)].sum() - self.thresholds)
        chances = np.concatenate([[1], above]) - np.concatenate([above, [0]])
        return int(self.grades[chances.argmax()]), float(chances @ self.grades)


def fit_severity(docs: DataFrame, text_col: str, grade_col: str, fitted_on: int = FITTED_ON, words: int = WORDS) -> SeverityModel:
    """Learn severity from texts with an integer grade, about ``fitted_on`` of them.

    The sample is drawn by a hash of the text, once for equal texts. Words are chosen by how
    far the mean grade of their texts lies from the overall mean, in standard errors. Rows
    without text or grade are left out.
    """
    graded = docs.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where(
        "text IS NOT NULL AND grade IS NOT NULL"
    )
    total = graded.count()
    share = min(1.0, fitted_on / max(1, total))
    drawn = graded.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    rows = sorted((r["text"], r["grade"]) for r in drawn.collect())
    grades = np.array([g for _, g in rows], dtype=float)
    counts: dict[bytes, list[float]] = {}
    for text, grade in rows:
        for word in set(words_of(text)):
            sums = counts.setdefault(word, [0.0, 0.0])
            sums[0] += 1
            sums[1] += grade
    spread, mean = (grades.std() or 1.0, grades.mean()) if len(rows) else (1.0, 0.0)
    apart = {w: abs(s / n - mean) * n**0.5 / spread for w, (n, s) in counts.items() if n >= 5}
    apart = {w: far for w, far in apart.items() if far >= APART}
    model = SeverityModel(sorted(set(grades.astype(int).tolist())), sorted(apart, key=lambda w: (-apart[w], w))[:words])
    if len(model.grades) > 1:
        model.fit([t for t, _ in rows], [g for _, g in rows])
    return model


def severity(spark: SparkSession, model: SeverityModel, text: Column) -> Column:
    """Struct of ``grade`` and ``expected`` severity of a text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("grade int, expected double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shared.value.predict(t or "") for t in texts], columns=["grade", "expected"])
        return found.astype({"grade": "Int32", "expected": "float64"})

    return of(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the ``toxic`` grades in ``labels``."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text")).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels", ("doc_id", "toxic")).select("doc_id", "toxic")
    model = fit_severity(docs.join(labels, "doc_id"), "text", "toxic")
    found = docs.select("doc_id", severity(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", F.col("found.grade").alias("grade"), F.col("found.expected").alias("expected_severity"), (F.col("found.grade") > 0).alias("toxic")
    )

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept, and the data folder, and returns a DataFrame; all but the last return the
columns of the documents. Null and empty texts, repeated rows and further columns are
handled by each stage as its function says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.contamination import without_benchmark
from zonalytics.llm.languages import UNDETERMINED, document_language_model, has_letters, language
from zonalytics.llm.packing import default_tokenizer, pack_documents
from zonalytics.llm.secrets import linked_secrets, redacted
from zonalytics.llm.simhash import near_duplicates
from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null, empty or without any letter.

    Where no document to learn from has a language, all texts with letters stay.
    """
    model = document_language_model(docs)
    if not model.languages:
        return docs.where(has_letters(F.col("text")))
    found = language(spark, model, F.col("text"))
    return docs.where(found["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Rows count singly, whatever their ids: of rows with the same id and text one stays, and a
    row without an id stays only if its group has no id at all.
    """
    # Row numbers hold only once they are written: a second reading may split the rows otherwise.
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicates(rows.select("row", F.col("document.text").alias("text")), id_col="row")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind in brackets; ``n_chars`` follows the text."""
    packed = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    # In two steps: a new column named text would otherwise be taken for the text that is redacted.
    found = linked_secrets(packed).select(
        "document", (F.size("secret_spans") > 0).alias("found"), redacted(F.col("text"), F.col("secret_spans")).alias("redacted")
    )
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast(dict(docs.dtypes).get("n_chars", "int"))}
    old = F.col("document")
    return found.select(*[F.when(F.col("found"), changed[c]).otherwise(old[c]).alias(c) if c in changed else old[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

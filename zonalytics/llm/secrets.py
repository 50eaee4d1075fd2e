"""Finding credentials in texts, and linking the parts of multipart credentials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.tables import stored
from zonalytics.sources.tables import read_table

VALUE_LETTERS = 8
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: What is reported wherever it stands, in the order that settles ties.
STRONG = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
#: What is reported only near a part that completes it.
WEAK = {
    "identifier": r"""(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "endpoint": r"""(?i:https?|ftps?|s3|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]{4,}""",
    "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
#: An opaque string counts as a possible secret if it mixes these.
MIXED = r"^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=[^0-9]*+[0-9])"
KINDS = (*STRONG, *WEAK)
SECRETS = tuple(KINDS.index(k) for k in ("assign", "hex", "opaque"))
#: Code points between two parts that still belong together.
REACH = 200
SPAN = "array<struct<start: int, kind: int, end: int>>"


def _spans(text: Column, found: Column, kind: str) -> Column:
    """Place of each match of a kind: the texts between the matches give the offsets."""
    pattern = (STRONG | WEAK)[kind]
    pairs = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        good = F.lit(True)
        if kind == "assign":
            good = F.length(F.regexp_extract(pair["match"], ASSIGNMENT, 1)) >= VALUE_LETTERS
        elif kind == "opaque":
            good = pair["match"].rlike(MIXED)
        return F.struct(
            end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    none = F.array().cast(SPAN)
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, state, step, lambda s: s["spans"])).otherwise(none)


def _near(part: str, other: str, reach: int) -> Column:
    return (F.col(f"{other}.start") - F.col(f"{part}.end") <= reach) & (
        F.col(f"{part}.start") - F.col(f"{other}.end") <= reach
    )


def _in_cells(parts: DataFrame, margin: int, cell: int) -> DataFrame:
    """A row for each cell of ``cell`` code points that a part, widened by ``margin``, meets."""
    first = F.floor((F.col("start") - margin) / cell)
    return parts.withColumn("cell", F.explode(F.sequence(first, F.floor((F.col("end") + margin) / cell))))


def linked_secrets(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None, reach: int = REACH
) -> DataFrame:
    """Add ``secret_spans`` to each row: the credentials in its whole text.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``, an index into
    ``KINDS``; spans are sorted by start, then kind. Strong parts (a secret assigned to a
    telling name, an access key id, a long hexadecimal string) always count. Weak parts (user
    names and ids, addresses of services, opaque strings) count only if a part that completes
    them lies within ``reach`` code points: a secret for identifiers and endpoints, one of
    those for an opaque string. Weak parts inside a strong one add nothing.

    Returns the columns in ``keep`` (default: all) and ``secret_spans``, which replaces a
    column of that name. Null and empty texts have no spans; repeated rows stay repeated.

    Texts are searched once. Only the weak parts' places are shuffled: they meet the other
    parts of their row by cells of ``reach`` code points, which hold few parts each, so the
    work grows with the number of parts even in a very long text.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "secret_spans"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    searched = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        text.alias("text"),
        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in (STRONG | WEAK).items()],
    )
    spans = {k: _spans(F.col("text"), F.col(k), k) for k in KINDS}
    rows = stored(
        searched.select(
            F.monotonically_increasing_id().alias("id"),
            "row",
            F.concat(*[spans[k] for k in STRONG]).alias("strong"),
            F.concat(*[spans[k] for k in WEAK]).alias("weak"),
        ),
        "secret-parts",
    )
    single, several = rows.where(F.size("weak") == 0), rows.where(F.size("weak") > 0)
    weak = _in_cells(several.select("id", F.inline("weak")), 0, reach)
    strong = _in_cells(several.select("id", F.inline("strong")), 0, reach)
    others = _in_cells(several.select("id", F.inline(F.concat("strong", "weak"))), reach, reach)
    place = (F.col("a.id") == F.col("b.id")) & (F.col("a.cell") == F.col("b.cell"))
    inside = (F.col("b.start") <= F.col("a.start")) & (F.col("a.end") <= F.col("b.end"))
    completes = F.col("a.kind").isin(*SECRETS) != F.col("b.kind").isin(*SECRETS)
    covered = weak.alias("a").join(strong.alias("b"), place & inside, "left_semi").select("id", "start", "kind").distinct()
    linked = (
        weak.alias("a")
        .join(others.alias("b"), place & completes & _near("a", "b", reach), "left_semi")
        .select("id", "start", "kind", "end")
        .distinct()
        .join(covered, ["id", "start", "kind"], "left_anti")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    joined = several.join(linked, "id", "left").select(
        "row", F.concat("strong", F.coalesce("linked", F.array().cast(SPAN))).alias("spans")
    )
    return (
        single.select("row", F.col("strong").alias("spans"))
        .union(joined)
        .select("row.*", F.array_sort("spans").alias("secret_spans"))
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(gap, F.get(names, span["kind"]))))
            .otherwise(state["parts"])
            .alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(
        spans,
        start,
        step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: counts by strong kind, and the spans as text.

    ``base_sha256`` is the SHA-256 of the strong spans alone, listed like ``spans``.
    """
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    spans = F.col("secret_spans")
    strong = F.filter(spans, lambda s: s["kind"] < len(STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return linked_secrets(docs, keep=["doc_id"]).select(
        "doc_id", *[count(k) for k in STRONG], F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )

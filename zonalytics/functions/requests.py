"""Column expressions that decode JSON request bodies and derive result keys.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of each
value: a threshold sent as the number 0 and one sent as the text "0" stay apart, and
bins of 2.5 or "5" can be told from an integer. All of it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.columns import python_float_text, shortest_decimal, single_json

QUERY_TYPES = ["Q1", "Q2", "Q3", "Q4", "Q5"]
DEFAULT_CONFIDENCE = 0.0
DEFAULT_BINS = 5
# A threshold sent as text must read as a plain number; casts alone take "NaN" and "0.5d".
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Error codes, in the order they are checked; a request carries the first that applies.
ERRORS = ["malformed_request", "invalid_zone", "invalid_type", "invalid_zone_b", "invalid_confidence", "invalid_bins"]

_INT_MAX = 2147483647


def _get(v: Column, path: str, kind: str | None = None) -> Column:
    return F.try_variant_get(v, path, kind or "variant")


def _json_type(v: Column, path: str) -> Column:
    """The JSON type of one field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT..,
    ARRAY.., VOID for an explicit null, or NULL when the field is absent."""
    return F.schema_of_variant(_get(v, path))


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL(")


def _absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _raw_fields(v: Column, body: Column) -> dict[str, Column]:
    """The values decoding reads from a body: its parsed VARIANT ``v`` and its text."""
    c = "$.params.confidence_min"
    return {
        "top": F.schema_of_variant(v),
        "tipo": _get(v, "$.tipo", "string"),
        "zona": _get(v, "$.zona_id", "string"),
        "zona_b": _get(v, "$.zona_id_b", "string"),
        "ct": _json_type(v, c),
        "c_text": _get(v, c, "string"),
        "c_double": _get(v, c, "double"),
        # VARIANT stores 0.0 and 0 alike, but the sender's text form tells an integer
        # token from a float one, and the original key prints them differently.
        "token": F.get_json_object(body, c),
        "bt": _json_type(v, "$.params.bins"),
        "b_long": _get(v, "$.params.bins", "long"),
    }


def _assemble(top: Column, tipo: Column, zona: Column, zona_b: Column, ct: Column, c_text: Column,
              c_double: Column, token: Column, bt: Column, b_long: Column) -> Column:
    is_object = top.startswith("OBJECT<")
    c_num = F.when(_is_number(ct), c_double).when(
        (ct == "STRING") & c_text.rlike(NUMBER_TEXT), c_text.try_cast("double"))
    confidence = F.when(_absent(ct), F.lit(DEFAULT_CONFIDENCE)).otherwise(c_num)
    conf_ok = _absent(ct) | c_num.isNotNull()
    sent = (
        F.when(_absent(ct), F.lit("0.0"))
        .when(_is_number(ct) & token.rlike(r"^-?[0-9]+$"), token)
        .when(_is_number(ct), python_float_text(c_double))
        .otherwise(c_text)
    )
    b_int = F.when(bt == "BIGINT", b_long)
    is_q5 = tipo == "Q5"
    bins = F.when(is_q5, F.when(_absent(bt), F.lit(DEFAULT_BINS)).when(
        (b_int >= 1) & (b_int <= _INT_MAX), b_int.cast("int")))
    bins_ok = ~is_q5 | _absent(bt) | F.coalesce((b_int >= 1) & (b_int <= _INT_MAX), F.lit(False))
    ok = F.coalesce(is_object, F.lit(False))
    return F.when(ok, F.struct(
        tipo.alias("query_type"), zona.alias("zone_id"),
        F.when(tipo == "Q4", zona_b).alias("zone_id_b"),
        confidence.alias("confidence_min"), F.when(conf_ok, sent).alias("conf_text"), bins.alias("bins"),
        conf_ok.alias("conf_ok"), F.coalesce(bins_ok, F.lit(True)).alias("bins_ok"),
    ))


def parse_request_body(body: Column) -> Column:
    """A struct of the decoded request fields and the first error, from a body text.

    Fields: query_type, zone_id, zone_id_b (Q4 only), confidence_min (0.0 when absent or
    null; a number or a numeric text), conf_text (the threshold as the sender wrote it:
    an integer as an integer, a number in its shortest form, a text as sent, 0.0 when
    absent), bins (5 by default for Q5, NULL for other types) and the validity facts the
    error needs. Zone ids are checked later against the catalog.

    As one expression the body is parsed once per use of a field; for tables use
    ``decode_request_bodies``, which parses each body once.
    """
    return _assemble(**_raw_fields(single_json(body), body))


def decode_request_bodies(df: DataFrame, body: str = "body", alias: str = "_p") -> DataFrame:
    """``df`` with the struct of ``parse_request_body`` added as column ``alias``.

    Decoding runs in three projections: the body parsed to VARIANT, the typed values read
    from it, then the struct. Each is referenced many times by the next, so the optimizer
    keeps them apart instead of inlining the parse into every field (which would parse
    each body dozens of times)."""
    cols = df.columns
    parsed = df.select(*cols, single_json(F.col(body)).alias("_rb_v"))
    raw = _raw_fields(F.col("_rb_v"), F.col(body))
    fields = parsed.select(*cols, *[c.alias(f"_rb_{k}") for k, c in raw.items()])
    return fields.select(*cols, _assemble(**{k: F.col(f"_rb_{k}") for k in raw}).alias(alias))


def first_error(parsed: Column, zone_ok: Column, zone_b_ok: Column) -> Column:
    """The first failing check of a parsed request, or NULL for a valid one."""
    qt = parsed["query_type"]
    return (
        F.when(parsed.isNull(), F.lit("malformed_request"))
        .when(~F.coalesce(zone_ok, F.lit(False)), F.lit("invalid_zone"))
        .when(~F.coalesce(qt.isin(*QUERY_TYPES), F.lit(False)), F.lit("invalid_type"))
        .when((qt == "Q4") & ~F.coalesce(zone_b_ok, F.lit(False)), F.lit("invalid_zone_b"))
        .when(~parsed["conf_ok"], F.lit("invalid_confidence"))
        .when(~parsed["bins_ok"], F.lit("invalid_bins"))
    )


def complete_key(query_type: Column, zone_id: Column, zone_id_b: Column, confidence: Column, bins: Column) -> Column:
    """type:zone:conf=c, c the shortest decimal of the threshold, then :b=zone for Q4 and
    :bins=n for Q5, so that equal keys always mean equal answers."""
    base = F.concat(query_type, F.lit(":"), zone_id, F.lit(":conf="), shortest_decimal(confidence))
    return (F.when(query_type == "Q4", F.concat(base, F.lit(":b="), zone_id_b))
            .when(query_type == "Q5", F.concat(base, F.lit(":bins="), bins.cast("string")))
            .otherwise(base))


def original_key(query_type: Column, zone_id: Column, conf_text: Column) -> Column:
    """The service's own shorter key, type:zone:conf=v with v as the sender wrote it."""
    return F.concat(query_type, F.lit(":"), zone_id, F.lit(":conf="), conf_text)

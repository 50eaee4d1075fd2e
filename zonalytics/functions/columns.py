"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Java prints doubles outside [1e-3, 1e7) in scientific form, e.g. 1.0E-5 or 1.25E7.
_JAVA_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it fails every comparison and is skipped by aggregates."""
    c = _col(c).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def guarded_ratio(a: Column, b: Column) -> Column:
    """a / b, or 0.0 unless b is positive."""
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds. The parts of the interval are summed because Spark's
    ``timestamp_diff`` reads times without a zone in the session's zone."""
    gap = end - start
    whole = sum((F.extract(F.lit(part), gap).cast("long") * F.lit(size * 1_000_000)
                 for part, size in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60))), F.lit(0).cast("long"))
    return whole + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def to_micros(c: Column | str) -> Column:
    """A timestamp_ntz as microseconds since 1970-01-01."""
    return micros_between(F.expr(EPOCH_NTZ), _col(c))


def from_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 as a timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(EPOCH_NTZ))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, exact to the microsecond."""
    return micros_between(start, end).cast("double") / F.lit(1e6)


def zone_number(zone_id: Column | str) -> Column:
    """The number after 'Z' in an id such as Z12; NULL for ids of another form."""
    c = _col(zone_id)
    return F.when(c.rlike(r"^Z[0-9]{1,9}$"), F.substring(c, 2, 9).cast("long"))


def _java_parts(x: Column):
    s = x.cast("string")
    sign = F.regexp_extract(s, _JAVA_SCI, 1)
    lead = F.regexp_extract(s, _JAVA_SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _JAVA_SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _JAVA_SCI, 4).try_cast("int")
    return s, sign, lead, frac, exp


def shortest_decimal(x: Column) -> Column:
    """The shortest plain decimal text that reads back as the same double, with at least
    one decimal place: 0 -> 0.0, 0.05 -> 0.05, 1e-05 -> 0.00001, 1e7 -> 10000000.0."""
    s, sign, lead, frac, exp = _java_parts(x)
    digits = F.concat(lead, frac)
    n = F.length(digits)
    large = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(400))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, large).otherwise(small))
    return F.when(s.contains("E"), plain).otherwise(s)


def python_float_text(x: Column) -> Column:
    """A double as Python's repr prints it: plain from 1e-4 up to 1e16, else like 1e-05."""
    s, sign, lead, frac, exp = _java_parts(x)
    sci = F.concat(
        sign,
        lead,
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    return F.when(s.contains("E") & ((exp < -4) | (exp >= 16)), sci).otherwise(shortest_decimal(x))


def single_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; NULL otherwise.

    ``try_parse_json`` alone stops after the first value and accepts what follows it. As the
    only element of an array, the value can have nothing behind it."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))

"""Zonal requests as a table: de-duplication, validation, result keys and answers.

A request table is answered without pairing requests with footprints. The distinct
parameter tuples (type, zone, second zone, threshold, bins) become probes into the
cumulative (zone, confidence) table of ``zonal.cumulative_table``, one probe per value
a request needs: its threshold, the second zone's threshold for Q4, and each bucket edge
for Q5. Answers are then assembled per parameter tuple and joined back to the requests,
so the footprint side is aggregated once however many requests arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.buckets import ABOVE_ONE, equal_width_edge
from zonalytics.functions.dimension import broadcast_if_small
from zonalytics.functions.requests import complete_key, decode_request_bodies, first_error, original_key
from zonalytics.operators.zonal import BUCKET_TYPE, _avg_area, _winner, cumulative_table

REQUEST_COLUMNS = ["request_id", "run_id", "ts", "received_at", "body"]
PARAM_COLUMNS = ["query_type", "zone_id", "zone_id_b", "confidence_min", "bins"]
ANSWER_COLUMNS = ["count", "n", "avg_area", "total_area", "density", "zone_a", "zone_b", "winner", "distribution"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies are identical, and should they ever
    differ the copy received first (then the smallest body) is kept. The minimum of a
    struct is combined map-side, so copies collapse before the shuffle."""
    pick = F.min(F.struct("received_at", "body", "run_id", "ts")).alias("_r")
    return requests.groupBy("request_id").agg(pick).select(
        "request_id", "_r.run_id", "_r.ts", "_r.received_at", "_r.body")


def validate(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Decoded fields and the first error of each row of a distinct request table.

    Columns: the request columns, the parsed fields (null for a malformed body),
    ``conf_text`` (the threshold as sent) and ``error`` (null for a valid request).
    Zone ids must equal a catalog id exactly; the catalog is joined by broadcast after a
    bounded size check.
    """
    parsed = decode_request_bodies(requests.select(*REQUEST_COLUMNS), "body", "_p")
    ids = broadcast_if_small(zones.select(F.col("zone_id").alias("_za")).distinct())
    ids_b = ids.select(F.col("_za").alias("_zb"))
    joined = (parsed.join(ids, parsed["_p.zone_id"] == ids["_za"], "left")
              .join(ids_b, parsed["_p.zone_id_b"] == ids_b["_zb"], "left"))
    p = F.col("_p")
    return joined.select(
        *REQUEST_COLUMNS,
        p["query_type"].alias("query_type"), p["zone_id"].alias("zone_id"), p["zone_id_b"].alias("zone_id_b"),
        p["confidence_min"].alias("confidence_min"), p["bins"].alias("bins"), p["conf_text"].alias("conf_text"),
        first_error(p, F.col("_za").isNotNull(), F.col("_zb").isNotNull()).alias("error"),
    )


def with_keys(valid: DataFrame) -> DataFrame:
    """Adds ``key`` (complete: equal keys mean equal answers) and ``ref_key`` (the
    service's shorter form, without the second zone and bins)."""
    c = F.col
    return valid.withColumn("key", complete_key(c("query_type"), c("zone_id"), c("zone_id_b"), c("confidence_min"),
                                                c("bins"))) \
        .withColumn("ref_key", original_key(c("query_type"), c("zone_id"), c("conf_text")))


def _probes(t: Column, qt: Column, zone: Column, zone_b: Column, bins: Column) -> Column:
    """(i, zone, x) probes a request needs: i = -1 its threshold, i = -2 the second
    zone's threshold (Q4), i = 0..bins the bucket edges raised to the threshold (Q5)."""
    def probe(i, z, x):
        return F.struct(i.alias("i"), z.alias("pz"), x.cast("double").alias("x"))
    own = probe(F.lit(-1), zone, t)
    edges = F.transform(F.sequence(F.lit(0), bins), lambda i: probe(
        i, zone, F.greatest(t, F.when(i >= bins, F.lit(ABOVE_ONE)).otherwise(equal_width_edge(i, bins)))))
    return (F.when(qt == "Q4", F.array(own, probe(F.lit(-2), zone_b, t)))
            .when(qt == "Q5", edges)
            .otherwise(F.array(own)))


def answer_params(points: DataFrame, zones: DataFrame, params: DataFrame,
                  counts: DataFrame | None = None) -> DataFrame:
    """Answers for each distinct parameter tuple of valid requests.

    ``params`` holds query_type, zone_id, zone_id_b, confidence_min and bins of valid
    requests (any number of rows); the result has one row per distinct tuple with the
    answer columns, those not belonging to the type null. ``counts`` may hold the
    footprints already reduced by ``zonal.zone_confidence_counts``.
    """
    p = params.select(*PARAM_COLUMNS).distinct()
    c = F.col
    probes = p.select(*PARAM_COLUMNS, F.explode(_probes(c("confidence_min"), c("query_type"), c("zone_id"),
                                                        c("zone_id_b"), c("bins"))).alias("_q")) \
        .select(*PARAM_COLUMNS, "_q.i", "_q.pz", "_q.x")
    cum = cumulative_table(points, zones, probes.select(c("pz").alias("zone_id"), "x"), counts) \
        .withColumnRenamed("zone_id", "pz")
    looked = probes.join(cum, ["pz", "x"], "left")

    def at(i: int, col: str, zero) -> Column:
        return F.coalesce(F.max(F.when(c("i") == i, c(col))), F.lit(zero))

    # One group per tuple, of bins + 1 rows at most.
    agg = looked.groupBy(*PARAM_COLUMNS).agg(
        at(-1, "c", 0).alias("_n"), at(-1, "ca", 0).alias("_na"), at(-1, "sa", 0.0).alias("_sa"),
        at(-2, "c", 0).alias("_nb"),
        F.sort_array(F.collect_list(F.when(c("i") >= 0, F.struct(c("i"), F.coalesce(c("c"), F.lit(0)).alias("c")))))
        .alias("_edges"),
    )
    areas = broadcast_if_small(zones.select(c("zone_id").alias("_z"), c("area_km2").alias("_area")))
    areas_b = areas.select(c("_z").alias("_zb"), c("_area").alias("_area_b"))
    a = agg.join(areas, agg["zone_id"] == areas["_z"], "left").join(areas_b, agg["zone_id_b"] == areas_b["_zb"], "left")
    qt, n = c("query_type"), c("_n").cast("long")
    da, db = n / c("_area"), c("_nb").cast("long") / c("_area_b")
    bins = c("bins")
    dist = F.transform(F.sequence(F.lit(0), bins - 1), lambda k: F.struct(
        k.alias("bucket"), equal_width_edge(k, bins).alias("min"), equal_width_edge(k + 1, bins).alias("max"),
        (F.element_at(c("_edges"), k + 1)["c"] - F.element_at(c("_edges"), k + 2)["c"]).cast("long").alias("count")))
    return a.select(
        *PARAM_COLUMNS,
        F.when(qt == "Q1", n).alias("count"),
        F.when(qt == "Q2", n).alias("n"),
        F.when(qt == "Q2", _avg_area(n, c("_na"), c("_sa"))).alias("avg_area"),
        F.when(qt == "Q2", c("_sa").cast("double")).alias("total_area"),
        F.when(qt == "Q3", da).alias("density"),
        F.when(qt == "Q4", da).alias("zone_a"),
        F.when(qt == "Q4", db).alias("zone_b"),
        F.when(qt == "Q4", _winner(c("zone_id"), c("zone_id_b"), da, db)).alias("winner"),
        F.when(qt == "Q5", dist).cast(BUCKET_TYPE).alias("distribution"),
    )


def result_json() -> Column:
    """The answer of a valid request as the object the service returns under
    "resultado". Null fields are written as JSON null, never left out."""
    c = F.col
    opts = {"ignoreNullFields": "false"}
    qt = c("query_type")
    return (F.when(qt == "Q1", F.to_json(F.struct("count"), opts))
            .when(qt == "Q2", F.to_json(F.struct("avg_area", "total_area", "n"), opts))
            .when(qt == "Q3", F.to_json(F.struct("density"), opts))
            .when(qt == "Q4", F.to_json(F.struct("zone_a", "zone_b", "winner"), opts))
            .when(qt == "Q5", F.to_json(F.struct("distribution"), opts)))


def response_json() -> Column:
    """{"error": code} for an invalid request, else {"resultado": answer}."""
    err = F.to_json(F.struct(F.col("error").alias("error")))
    return F.when(F.col("error").isNotNull(), err).otherwise(F.concat(F.lit('{"resultado": '), result_json(), F.lit("}")))


def attach_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Join answers to requests on the parameter tuple (nulls equal). The answers table
    has one row per distinct tuple; it is broadcast only after a bounded row count, else
    the join is shuffled and adaptive execution splits skewed tuples."""
    ans = broadcast_if_small(answers.select(*[F.col(c).alias(f"_{c}") for c in PARAM_COLUMNS], *ANSWER_COLUMNS))
    cond = [requests[c].eqNullSafe(ans[f"_{c}"]) for c in PARAM_COLUMNS]
    return requests.join(ans, cond, "left").drop(*[f"_{c}" for c in PARAM_COLUMNS])


def answer_requests(requests: DataFrame, points: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per distinct request_id: parsed fields, error, answers and response text."""
    return answer_checked(validate(distinct_requests(requests), zones), points, zones)


def answer_checked(checked: DataFrame, points: DataFrame, zones: DataFrame,
                   counts: DataFrame | None = None) -> DataFrame:
    """``answer_requests`` for a table already reduced and validated by ``validate``,
    optionally with the footprints already reduced to (zone, confidence) counts."""
    valid_params = checked.where(F.col("error").isNull()).select(*PARAM_COLUMNS)
    answered = attach_answers(checked, answer_params(points, zones, valid_params, counts))
    ok = F.col("error").isNull()
    masked = answered.select("request_id", "run_id", "ts", *PARAM_COLUMNS, "error",
                             *[F.when(ok, F.col(c)).alias(c) for c in ANSWER_COLUMNS])
    return masked.withColumn("response", response_json())

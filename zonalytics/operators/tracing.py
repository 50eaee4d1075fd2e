"""Pairing requests with the log events that recorded them.

The log has no request id: an event can belong to any request of its run and key that was
waiting at its time. Requests and events of a key are sorted by time and walked once, with the
waiting requests in a queue. Each event goes to the request that has waited longest and hasn't
timed out, which is the same as each request taking the earliest event that is left. A task
holds one Arrow batch and the requests of one timeout, whatever the number of events.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.functions.columns import from_micros, nan_to_null, to_micros

TRACED = "request_id long, run_id string, key string, received long, logged long, outcome string, latency_ms double, source string"
NAMES = ["request_id", "run_id", "key", "received", "logged", "outcome", "latency_ms", "source"]


def _walk(timeout_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: deque[tuple] = deque()
        place = None
        for pdf in batches:
            done = []
            columns = [pdf[c].tolist() for c in ("run_id", "key", "_t", "_event", "_id", "outcome", "latency_ms", "source")]
            for run_id, key, t, event, request_id, *logged in zip(*columns):
                # Whoever waits for another key, or too long, gets nothing.
                while waiting and (place != (run_id, key) or waiting[0][3] + timeout_us < t):
                    done.append((*waiting.popleft(), None, None, None, None))
                place = run_id, key
                if not event:
                    waiting.append((request_id, run_id, key, t))
                elif waiting:
                    done.append((*waiting.popleft(), t, *logged))
            yield pd.DataFrame(done, columns=NAMES, dtype=object)
        yield pd.DataFrame([(*w, None, None, None, None) for w in waiting], columns=NAMES, dtype=object)
    return run


def traced_requests(requests: DataFrame, log: DataFrame, timeout_s: float) -> DataFrame:
    """One row per request (request_id, run_id, key, received_at) with the log event it got, or nulls.

    An event fits a request of its run and key from ``received_at`` until ``timeout_s`` later.
    Requests choose by ``received_at``, then id; of events at the same time the fastest goes first.
    """
    asked = requests.select("run_id", "key", to_micros("received_at").alias("_t"), F.lit(False).alias("_event"), F.col("request_id").alias("_id"),
                            F.lit(None).cast("string").alias("outcome"), F.lit(None).cast("double").alias("latency_ms"), F.lit(None).cast("string").alias("source"))
    events = log.select("run_id", "key", to_micros("ts").alias("_t"), F.lit(True).alias("_event"), F.lit(0).cast("long").alias("_id"),
                        "outcome", nan_to_null("latency_ms").alias("latency_ms"), "source")
    order = ["run_id", "key", "_t", "_event", "_id", *[F.asc_nulls_last(c) for c in ("latency_ms", "outcome", "source")]]
    rows = asked.union(events).repartition("run_id", "key").sortWithinPartitions(*order)
    found = rows.mapInPandas(_walk(round(timeout_s * 1_000_000)), TRACED)
    return found.select("request_id", "run_id", "key", from_micros("received").alias("received_at"), from_micros("logged").alias("log_ts"),
                        "outcome", nan_to_null("latency_ms").alias("latency_ms"), "source")

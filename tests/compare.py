"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    """The DataFrame equals the reference query as a multiset of rows (floats to 1e-9)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, reference has {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e), f"row {g} differs from reference {e}"

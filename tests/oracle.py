"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9):
    got = [tuple(_norm(x) for x in r) for r in actual]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}\n got={got[:5]}\nwant={want[:5]}"
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_same(x, y, rel) for x, y in zip(g, w)), f"row {i}: {g} != {w}"


def canonical_json(text):
    """JSON text compared as parsed JSON: key order and spelling ignored."""
    import json

    return None if text is None else json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def _canon(rows, json_cols):
    if not json_cols:
        return rows
    return [tuple(canonical_json(v) if i in json_cols else v for i, v in enumerate(r)) for r in rows]


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False, rel: float = 1e-9, json_cols=()):
    actual = _canon([tuple(r) for r in df.collect()], json_cols)
    expected = _canon(duck_rows(root, sql), json_cols)
    assert_rows_match(actual, expected, ordered=ordered, rel=rel)
    return actual

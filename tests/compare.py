"""Multiset comparison of result rows with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def _sort_key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        out.append((kind, round(val, 6) if isinstance(val, float) else val))
    return tuple((k, str(x)) for k, x in out)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka != kb:
        return False
    if isinstance(va, float) and isinstance(vb, float):
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, data_dir: str, tables=("shipment_log", "shipment_messages", "shipment_records", "stage_catalog")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(got_cols, got, want_cols, want, context=""):
    assert list(got_cols) == list(want_cols), f"{context}: columns {got_cols} != {want_cols}"
    assert len(got) == len(want), f"{context}: {len(got)} rows != {len(want)} rows"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got_cols, a, b):
            assert _close(x, y), f"{context}: row {i} column {c}: {x!r} != {y!r}\n got  {a}\n want {b}"

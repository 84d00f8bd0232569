"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ["sprints", "work_items", "app_features", "dev_tasks", "followup_notes", "stop_terms"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-7) -> None:
    """Same multiset of rows; floats equal within ``rel``, ordered by ``digits`` digits."""
    a = sorted([tuple(r) for r in spark_rows], key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    b = sorted([tuple(r) for r in duck_rows], key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        same = len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
        assert same, f"first difference:\n spark  {x}\n duckdb {y}"

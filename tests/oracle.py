"""Compare a Spark result with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duckdb_rows(sql: str, data_dir: str, params: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql, params or {})
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _is_float(v):
    return isinstance(v, float)


def _key(row):
    """Non-float values of a row (floats compared separately with a tolerance)."""
    out = []
    for v in row:
        if _is_float(v):
            continue
        if isinstance(v, list):
            v = tuple(v)
        elif hasattr(v, "asDict"):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def assert_same_bag(spark_df, sql: str, data_dir: str, params: dict | None = None,
                    rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same multiset of rows; float columns equal within a tolerance, others exactly."""
    cols, expected = duckdb_rows(sql, data_dir, params)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), f"{len(got_rows)} rows vs {len(expected)} expected"
    groups_got, groups_exp = {}, {}
    for r in got_rows:
        groups_got.setdefault(_key(r), []).append(r)
    for r in expected:
        groups_exp.setdefault(_key(r), []).append(r)
    assert set(groups_got) == set(groups_exp), (
        f"missing {list(set(groups_exp) - set(groups_got))[:3]}; extra {list(set(groups_got) - set(groups_exp))[:3]}"
    )
    for k, rows in groups_exp.items():
        mine = groups_got[k]
        assert len(mine) == len(rows), (k, len(mine), len(rows))
        def fkey(r):
            return tuple((v is None, v if v is not None else 0.0) for v in r if _is_float(v) or v is None)
        for a, b in zip(sorted(mine, key=fkey), sorted(rows, key=fkey)):
            for x, y in zip(a, b):
                if _is_float(x) or _is_float(y):
                    assert _close(x, y, rel, abs_tol), (k, a, b)
    return len(got_rows)

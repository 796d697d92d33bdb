"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, e.g. ``sf0.01`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "toArray"):
        return [float(x) for x in v.toArray()]
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            key.append((1, f"{v:+025d}"))
        else:
            key.append((1, str(v)))
    return key


def same_value(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """The Spark DataFrame holds the same rows (and column names) as the DuckDB statement."""
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [[_norm(v) for v in r] for r in cur.fetchall()]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = [[_norm(v) for v in r] for r in spark_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(same_value(a, b, rel) for a, b in zip(g, w)), (g, w)

"""Comparison helpers: run a query on Spark and its SQL on DuckDB, compare rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["movie_ratings", "movies", "movie_details", "jokes", "joke_ratings", "rating_lines"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, col, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (i, col, a, b)
            else:
                assert x == y, (i, col, a, b)


def assert_matches_sql(df, sql: str, base_dir: str, nonempty: bool = True, **tol):
    got = spark_frame(df)
    want = duckdb_frame(sql, base_dir)
    if nonempty:
        assert len(want) > 0, "reference SQL returned no rows"
    assert_frames_match(got, want, **tol)

"""Run SQL statements in DuckDB over the test tables and compare results with Spark's."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "energy_feed",
    "energy_series",
    "obs_history",
    "feed_manifest",
    "area_list",
    "commodity_list",
    "flow_list",
    "extract_requests",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(x) for x in rec))

    def key(row):
        return tuple((x is None, "" if x is None else str(round(x, 4) if isinstance(x, float) else x)) for x in row)

    return sorted(rows, key=key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = _rows(actual), _rows(expected)
    for ra, re_ in zip(a_rows, e_rows):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                    x = x.tz_localize(None) if x.tzinfo is not None else x
                    y = y.tz_localize(None) if y.tzinfo is not None else y
                assert x == y, (ra, re_)


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()


def compare_with_sql(df, sql: str, data_dir: str, **tol):
    """Run the Spark result and the SQL statement; assert the same multiset of rows."""
    assert_same_rows(spark_result(df), duckdb_result(sql, data_dir), **tol)

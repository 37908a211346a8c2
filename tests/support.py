"""Helpers shared by the tests: the data folder and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = [
    "authors",
    "readers",
    "articles",
    "article_changes",
    "article_impressions",
    "article_deleted",
    "live_article_ids",
    "feed_pages",
    "app_reads",
]


def data_root(scale: str = "sf0.01") -> str:
    """The folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each source table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    import datetime as dt

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):.6f}")
        return (2, str(v))

    return tuple(part(v) for v in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, tol: float = 1e-9) -> None:
    """Both results hold the same multiset of rows (column order as in the
    Spark result; floats compared with a tolerance)."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_pdf.columns), (list(left.columns), list(duck_pdf.columns))
    a = sorted(rows_of(left), key=_key)
    b = sorted(rows_of(duck_pdf), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            numeric = (int, float)
            if isinstance(u, numeric) and isinstance(v, numeric) and not isinstance(u, bool) and not isinstance(v, bool):
                assert u is not None and v is not None and abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))), (x, y)
            else:
                assert u == v, (x, y)

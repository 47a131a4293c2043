"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["film", "actor", "film_actor", "film_category", "inventory", "address", "renter", "staff", "store",
          "rental", "payment", "stock_feed", "feed_call"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, con, sql: str) -> None:
    expected = con.execute(sql).fetchdf()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, list(actual.columns))
    e = rows_of(expected, list(expected.columns))
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert _close(x, y), f"{x} != {y}"


def _close(x: tuple, y: tuple) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif hasattr(u, "isoformat") and hasattr(v, "isoformat"):
            if pd.Timestamp(u) != pd.Timestamp(v):
                return False
        elif u != v:
            return False
    return True

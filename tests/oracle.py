"""Comparing a Spark query with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["property_sales", "assessor_sales", "assessor_overrides", "daily_cases", "daily_doses",
          "passenger_train", "passenger_test"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return ("d", v.date().isoformat())
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return ("d", v.isoformat())
    if isinstance(v, datetime.datetime):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)) or hasattr(v, "__float__") and not isinstance(v, str):
        f = float(v)
        if f == int(f) and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.{digits}g}") if abs(f) >= 1e-9 else 0.0
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> int:
    """Same columns and the same multiset of rows (floats to ``digits`` significant decimals)."""
    ours = spark_df.toPandas()
    theirs = con.sql(sql).df()
    assert list(ours.columns) == list(theirs.columns), (list(ours.columns), list(theirs.columns))
    a, b = rows_of(ours, digits), rows_of(theirs, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
    return len(a)

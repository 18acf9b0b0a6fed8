"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd): from TEST_DATA_DIR, required."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (1, v.isoformat())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return (1, ts.isoformat())
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return (1, round(v, 6))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (bytes, bytearray, memoryview, list))
                                          and pd.isna(x)) else x) for x in rec))
    out.sort()
    return out


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark result with timestamps as naive UTC."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(spark_df, folder: str, sql: str) -> None:
    left = spark_rows(spark_df)
    right = duckdb_result(folder, sql)
    cols = list(spark_df.columns)
    assert list(right.columns) == cols, (list(right.columns), cols)
    a, b = rows_of(left, cols), rows_of(right, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"spark {len(a)} rows vs sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
        )

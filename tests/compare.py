"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ("guide_log_lines", "export_log_lines", "audience_lines", "guide_text_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return ("",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("",)
        return ("f", round(v, 9))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, date) and not isinstance(v, datetime):  # DuckDB's frames hold dates as midnights
        v = datetime(v.year, v.month, v.day)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def rows_of(df: pd.DataFrame) -> list:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()], columns=df.columns)


def assert_same(spark_df, tables: str, sql: str) -> None:
    expected = duckdb_rows(tables, sql)
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (len(g), len(e))
    if g != e:
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")

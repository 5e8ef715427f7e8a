"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    return v


def as_rows(df: pd.DataFrame, cols) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)),
                  key=repr)


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    got = spark_df.toPandas()
    exp = duck(data_dir).execute(sql).df()
    cols = list(exp.columns)
    assert list(got.columns) == cols
    a, b = as_rows(got, cols), as_rows(exp, cols)
    assert a == b, (len(a), len(b), sorted(set(a) - set(b), key=repr)[:3],
                    sorted(set(b) - set(a), key=repr)[:3])
    return len(a)


def rows(df) -> list:
    return [tuple(r) for r in df.collect()]

"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "point_sets",
    "streams",
    "points",
    "vectors",
    "point_lines",
    "item_events",
    "documents",
    "pages",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).df()


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            col = pd.to_datetime(df[c], utc=True)
            df[c] = col.dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def _plain(v):
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    return v


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    a, b = _canon(got), _canon(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-12, atol=0, equal_nan=True), c
        else:
            assert [_plain(v) for v in x] == [_plain(v) for v in y], c


def check(spark, tables_dir, fn, sql) -> pd.DataFrame:
    got = fn(spark, tables_dir).toPandas()
    assert_same(got, duck(tables_dir, sql))
    return got

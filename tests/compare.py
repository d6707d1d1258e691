"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

STAR_TABLES = ("fact_sales", "dim_customers", "dim_products")


def data_dir() -> Path:
    """The folder that holds the test tables, one folder for each size."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, dt.datetime):
        return ("d", v.date().isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalised(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_result, duck_result, ordered=False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        a, b = normalised(s_rows), normalised(d_rows)
    for x, y in zip(a, b):
        assert x == y, f"first differing row: spark={x} duckdb={y}"

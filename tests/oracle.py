"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "comments",
    "stop_terms",
    "cities",
    "locations",
    "forecasts",
    "matrices",
    "matrix_entries",
    "dense_rows",
    "matmul_requests",
    "documents",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 3)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = (F.unix_micros(c) / 1e6).alias(f.name)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string").alias(f.name)
        cols.append(c)
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _sortable(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return str(tuple(_sortable(y) for y in x))
    return x


def _key(r):
    return tuple((x is None, str(type(x)), _sortable(x)) for x in r)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same(df: DataFrame, data_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    assert scols == dcols, (scols, dcols)
    srows.sort(key=_key)
    drows.sort(key=_key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            assert _close(x, y, float_tol), (a, b)
    return len(srows)

"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["replica_src", "replica_dst", "lines_src", "lines_dst", "column_catalog", "sample_check", "verify_data",
          "table_lines", "ledger_src", "ledger_dst"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    from decimal import Decimal
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected;\n"
                             f"missing {missing}\nextra {extra}")

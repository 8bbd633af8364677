"""Comparison of a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("budget_ledger", "catalog_responses", "landing_files", "dictionary_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in cur.fetchall())


def compare(df, con, sql):
    """(equal, detail) for the multiset of rows of ``df`` against the SQL result."""
    cols = df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"spark={sum(a.values())} sql={sum(b.values())} only_spark={only_a} only_sql={only_b}"

"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from kedai.schemas import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def duckdb_rows(sql: str, folder: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or list(RAW_TABLES) + ["dq_checks"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, sql: str, folder: str, ignore=()):
    cols, expected = duckdb_rows(sql, folder)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    b_got, b_exp = bag(got), bag(exp)
    if b_got != b_exp:
        missing = list((b_exp - b_got).elements())[:5]
        extra = list((b_got - b_exp).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(exp)}; missing {missing}; extra {extra}"
        )

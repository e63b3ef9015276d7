"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ["retail_orders", "retail_customers", "retail_products", "order_feed_raw", "retail_returns", "marketing_spend"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the retail tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows as a multiset (or as a sequence when ``ordered``)."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (spark_df.columns, rel.columns)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_rows]
        want = [tuple(_norm(v) for v in r) for r in want_rows]
    else:
        got, want = normalised(got_rows), normalised(want_rows)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"

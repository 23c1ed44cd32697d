"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "organizations", "shelf_locations", "bib_records", "bib_tags", "bib_subfields",
    "item_records", "patrons", "transaction_headers", "transaction_details",
    "item_checkouts", "notification_queue", "ill_requests",
    "code_names", "hold_routing_sequences", "item_templates", "funds",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, places: int = 6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, places), normalise(d_rows, places)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows; spark only {only_s}; duckdb only {only_d}")
    return len(a)

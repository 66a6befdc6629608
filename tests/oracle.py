"""Running the library's DuckDB statements over the standard tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["raw_works", "topic_keywords", "run_events", "load_state", "extraction_specs", "work_lines"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def canonical(value):
    """A comparable, hashable form: UTC-naive times, rounded floats, tuples for lists and structs."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def canonical_rows(rows) -> list:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)

"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["aircrafts", "airports", "flights", "flight_statuses", "ticket_flights", "boarding_passes", "airframe_assignments", "delay_reasons", "query_log"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1.0)
    return a == b


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, 4) if not (math.isnan(v) or math.isinf(v)) else str(v)
        out.append((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0))
    return tuple(out)


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool, rel: float = 1e-9) -> list[str]:
    """Differences between two results; empty when they agree."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
        return problems
    a, b = list(spark_rows), list(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems


def is_ordered(sql: str) -> bool:
    tail = sql.strip().rsplit(")", 1)[-1].upper()
    return "ORDER BY" in tail and "LIMIT" not in tail

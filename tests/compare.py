"""Helpers that compare a Spark result with a DuckDB query over the same
Parquet tables, as unordered multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

RAW_TABLES = (
    "fact_crash", "fact_person", "fact_parish_normalized_data",
    "ref_parish", "fact_state_stats", "fact_dwi_arrest", "fact_resident_population",
)


def duckdb_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` with each raw table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(source) / (t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, source: str) -> None:
    """Asserts the DataFrame holds the same columns and rows as the SQL query."""
    cols, expected = duckdb_rows(sql, source)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")

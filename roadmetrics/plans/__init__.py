"""Measures, derived measures, data checks, the alcohol model and the report."""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, over the raw tables by their names) that
    states what the query ``name`` returns; used to test the Spark plans."""
    return (_SQL / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _SQL.glob("*.sql"))

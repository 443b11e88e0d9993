"""The numbered listing against the measures it is made of."""

from compare import duckdb_rows, multiset
from roadmetrics import jobs
from roadmetrics.plans import reference_sql

PARTS = {"crashes": ("parish_crashes", "crash_type", "crashes"), "casualties": ("parish_casualties", "injury_status", "persons"),
         "alcohol_crashes": ("parish_alcohol_crashes", "crash_type", "alcohol_crashes"),
         "cmv_crashes": ("parish_cmv_crashes", "crash_type", "cmv_crashes")}


def test_listing_is_numbered_in_order(spark, sf001):
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS measure, {category} AS category, parish_name, year, parish_code, {count} AS count "
        f"FROM ({reference_sql(job).strip().rstrip(';')})" for name, (job, category, count) in PARTS.items())
    order = ", ".join(f"{c} NULLS FIRST" for c in ("measure", "category", "parish_name", "year", "parish_code"))
    columns, expected = duckdb_rows(f"SELECT row_number() OVER (ORDER BY {order}) AS position, * FROM ({union})", sf001)
    got = jobs.sorted_measure_export(spark, sf001)
    assert got.columns == columns
    assert multiset(got.collect()) == multiset(expected)

"""SQL text run over the warehouse matches the DataFrame measures."""

import contextlib
import io

from builders import warehouse
from compare import multiset
from roadmetrics.plans import measures as M
from roadmetrics.sources.sql import run_sql
from roadmetrics.sources.warehouse import load_warehouse

PARISH_DRIVERS = """
WITH sums AS (
    SELECT year, parish_code,
           SUM(licensed_drivers) AS drivers,
           SUM(youth_licensed_drivers) AS young_drivers
    FROM {driver_population}
    WHERE year BETWEEN :first_year AND :last_year
    GROUP BY year, parish_code
)
SELECT s.year, s.parish_code, p.parish_name, s.drivers, s.young_drivers,
       CAST(try_divide(CAST(s.young_drivers AS DECIMAL(38, 0)) * 100, s.drivers) AS DECIMAL(10, 2)) AS young_pct
FROM sums s JOIN {parish} p ON p.parish_code = s.parish_code
"""

STATE_FATAL = """
SELECT y.crash_year AS year, COUNT(*) AS crashes
FROM (SELECT crash_year FROM {crash}
      WHERE severity_code = :code AND crash_year BETWEEN :first_year AND :last_year) y
GROUP BY y.crash_year
"""


def test_parish_drivers_as_sql_matches_measure(spark, sf0001):
    w = load_warehouse(spark, sf0001)
    got = run_sql(w, PARISH_DRIVERS, first_year=2019, last_year=2023)
    want = M.licensed_drivers(w, (2019, 2023), M.PARISH)
    assert got.columns == want.columns
    assert multiset(got.collect()) == multiset(want.collect())


def test_parameters_bind_as_values_and_filter_the_scan(spark, sf0001):
    w = load_warehouse(spark, sf0001)
    got = run_sql(w, STATE_FATAL, code="100", first_year=2020, last_year=2021)
    fatal = M.crashes(w, (2020, 2021), M.STATE).filter("crash_type = 'Fatal'").select("year", "crashes")
    assert multiset(got.collect()) == multiset(fatal.collect())
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        got.explain("formatted")
    pushed = [line for line in printed.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("crash_year" in line for line in pushed)


def test_parameter_text_is_not_sql(spark):
    # A made-up parish name that would break the query if spliced into the text.
    w = warehouse(spark, arrests=[dict(parish_name="O'Brien' OR 1=1 --"), dict(parish_name="Alpha")])
    got = run_sql(w, "SELECT COUNT(*) AS n FROM {dwi_arrest} WHERE parish_name = :name", name="Alpha")
    assert got.first()["n"] == 1

"""Measures kept as SQL text, run over the warehouse with ``run_sql``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from roadmetrics.operators.joins import unique_unit_costs
from roadmetrics.session import in_small_tasks
from roadmetrics.sources.sql import run_sql
from roadmetrics.sources.warehouse import Warehouse

# Persons meet their crash once; each vehicle of an area becomes one row before
# its costs are added up, so distinct vehicles need no second join.
ALCOHOL_CRASH_COSTS = """
WITH vehicles AS (
    SELECT c.crash_year AS year, c.parish_code, GROUPING(c.parish_code) = 1 AS statewide, p.vehicle_id,
           COUNT_IF(p.injury_code = '100') AS killed,
           COUNT_IF(p.injury_code IN ('101', '102', '103')) AS injured,
           COUNT_IF(p.injury_code = '104') AS uninjured,
           COUNT_IF(c.predicted_alcohol AND p.injury_code = '100') AS alcohol_killed,
           COUNT_IF(c.predicted_alcohol AND p.injury_code IN ('101', '102', '103')) AS alcohol_injured,
           COUNT_IF(c.predicted_alcohol AND p.injury_code = '104') AS alcohol_uninjured,
           COALESCE(BOOL_OR(c.predicted_alcohol), false) AS alcohol
    FROM {person} p JOIN {crash} c ON p.crash_id = c.crash_id
    WHERE c.crash_year BETWEEN :first_year AND :last_year
    GROUP BY GROUPING SETS ((c.crash_year, c.parish_code, p.vehicle_id), (c.crash_year, p.vehicle_id))
), areas AS (
    SELECT year, parish_code, statewide,
           SUM(killed) AS killed, SUM(injured) AS injured, SUM(uninjured) AS uninjured, COUNT(vehicle_id) AS vehicles,
           SUM(alcohol_killed) AS alcohol_killed, SUM(alcohol_injured) AS alcohol_injured,
           SUM(alcohol_uninjured) AS alcohol_uninjured, COUNT(CASE WHEN alcohol THEN vehicle_id END) AS alcohol_vehicles
    FROM vehicles
    GROUP BY year, parish_code, statewide
), priced AS (
    SELECT a.year, a.parish_code, a.statewide,
           CAST(killed * fatality_cost + injured * injury_cost + uninjured * no_injury_cost
                + vehicles * vehicle_cost AS DECIMAL(18, 2)) AS total_cost,
           CAST(alcohol_killed * fatality_cost + alcohol_injured * injury_cost + alcohol_uninjured * no_injury_cost
                + alcohol_vehicles * vehicle_cost AS DECIMAL(18, 2)) AS alcohol_cost
    FROM areas a JOIN {unit_cost} u ON u.year = a.year
)
SELECT IF(c.statewide, 'state', 'parish') AS level, r.parish_code, r.parish_name, c.year, c.total_cost, c.alcohol_cost,
       CAST(try_divide(c.alcohol_cost * 100, c.total_cost) AS DECIMAL(10, 2)) AS alcohol_pct
FROM priced c LEFT JOIN {parish} r ON r.parish_code = c.parish_code AND NOT c.statewide
WHERE c.statewide OR r.parish_code IS NOT NULL
"""


def alcohol_crash_costs(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Cost of all crashes and of alcohol-flagged ones, in dollars, for the state
    and each roster parish per crash year, and the latter's share.

    Costs follow ``measures.costs``; a vehicle counts once in each area and year.
    A year given twice in the unit costs fails the query."""
    first, last = (int(y) for y in years)
    checked = replace(w, person=in_small_tasks(w.person), unit_cost=unique_unit_costs(w.unit_cost))
    return run_sql(checked, ALCOHOL_CRASH_COSTS, first_year=first, last_year=last)

"""Distinct vehicles and casualties of any period, from small stored sketches.

The vehicles of a year are not the sum of its months, as one can crash twice.
Exact counts of a new period therefore read all its persons again. A sketch of
each month and parish keeps enough to estimate the distinct count of any set of
months and parishes by merging, so persons are read once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.plans.measures import PARISH, STATE

LOG_SIZE = 14
"""Logarithm of a sketch's registers: estimates are off by about 0.8 % (one standard deviation)."""

MEASURES = ("vehicles", "casualties")


def monthly_sketches(crash: DataFrame, person: DataFrame) -> DataFrame:
    """One row for each month and parish code of a crash with persons, from the raw tables: a sketch of the
    vehicles and one of the people killed or injured.

    Repeated rows change nothing, so the sketches of a later load can simply be
    appended to those stored before. Crashes without a date are left out.
    """
    month = F.trunc("crash_date", "month").alias("month")
    crashes = crash.where("crash_date is not null").select(F.col("crash_pk").alias("crash_sk"), month, "parish_code")
    hurt = F.col("injury_status_code").isin(X.KILLED, *X.INJURED)
    people = person.select("crash_sk", "vehicle_sk", F.when(hurt, F.col("person_pk")).alias("hurt"))
    return people.join(crashes, "crash_sk").groupBy("month", "parish_code").agg(
        F.hll_sketch_agg("vehicle_sk", LOG_SIZE).alias("vehicles"), F.hll_sketch_agg("hurt", LOG_SIZE).alias("casualties"))


def _estimates() -> list[Column]:
    return [F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in MEASURES]


def period_estimates(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Estimated distinct vehicles and casualties per parish code in the months from ``first`` to ``last``."""
    months = F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last))
    return sketches.where(months).groupBy("parish_code").agg(*_estimates())


def rolling_estimates(sketches: DataFrame, parish: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct vehicles and casualties of every run of ``months`` months that the data covers.

    Returns level, parish_code, parish_name, last_month (first day of the run's
    last month), vehicles and casualties. The state has every crash, a parish
    those of its roster code; a parish without persons in a run has no row.
    """
    covered = sketches.agg(F.add_months(F.min("month"), months - 1).alias("from"), F.max("month").alias("to"))
    ends = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))).alias("last_month")
    runs = sketches.select(ends, "parish_code", *MEASURES).join(F.broadcast(covered), F.col("last_month").between(F.col("from"), F.col("to")))
    found = runs.groupingSets([["last_month", "parish_code"], ["last_month"]], "last_month", "parish_code").agg(
        F.when(F.grouping("parish_code") == 1, F.lit(STATE)).otherwise(F.lit(PARISH)).alias("level"), *_estimates())
    roster = parish.select(F.col("parish_code").alias("code"), F.col("parish_description").alias("parish_name")).distinct()
    named = found.join(roster, F.col("parish_code") == F.col("code"), "left")
    return named.where(f"level = '{STATE}' or code is not null").select("level", "parish_code", "parish_name", "last_month", *MEASURES)

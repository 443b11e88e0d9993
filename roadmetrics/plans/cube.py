"""Casualty counts for every period, area and class, with totals that count nobody twice.

A person or vehicle can be found in several crashes, so the distinct count of a
year is not the sum of its months. Counting each of the many totals by itself
would repeat every row for each of them. Instead, each person is reduced to the
set of cells (month, parish, class) it occurs in. Nearly all have one cell, so
there are few different sets. They are counted, and only these counts are handed
on to the totals that a set touches, once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.plans.measures import PARISH, STATE
from roadmetrics.session import in_small_tasks

COUNTS = ("crashes", "killed", "injured", "vehicles")

# All totals that a cell is part of: its own and every class, for the state and the parish, in four periods.
_TOTALS = f"""flatten(transform(
    array(date_format(c.month, 'yyyy-MM'), concat(date_format(c.month, 'yyyy'), '-Q', quarter(c.month)), date_format(c.month, 'yyyy'), 'all'),
    p -> flatten(transform(array(c.crash_type, 'All'), t -> array(
        struct('{STATE}' as level, int(null) as parish_code, p as period, t as crash_type),
        struct('{PARISH}' as level, c.parish_code as parish_code, p as period, t as crash_type))))))"""


def casualty_cube(crash: DataFrame, person: DataFrame, parish: DataFrame) -> DataFrame:
    """Crashes, persons killed and injured and vehicles of every total with a crash, from the raw tables.

    Persons belong to the crash of their key. The state has every crash, a parish
    those of its roster code. Classes are those of the report, 'Other' for any
    other code, and 'All'. Distinct persons and vehicles are counted, so repeated
    rows change nothing.
    """
    cell = F.struct(F.trunc("crash_date", "month").alias("month"), "parish_code", X.crash_class("crash_severity_code", "Other").alias("crash_type")).alias("cell")
    crashes = crash.select(F.col("crash_pk").alias("crash_sk"), "crash_date", "parish_code", "crash_severity_code")
    status = F.col("injury_status_code")
    kind = F.when(status == X.KILLED, F.lit("killed")).when(status.isin(*X.INJURED), F.lit("injured"))
    people = in_small_tasks(person).select("crash_sk", kind.alias("kind"), F.when(kind.isNotNull(), F.col("person_pk")).alias("person_pk"), "vehicle_sk")
    # Few narrow columns look small enough to broadcast, but crashes grow with the data.
    joined = people.where("person_pk is not null or vehicle_sk is not null").join(crashes.hint("merge"), "crash_sk")
    found = joined.select(cell, F.inline(F.array(
        F.struct("kind", F.col("person_pk").alias("id")), F.struct(F.lit("vehicles").alias("kind"), F.col("vehicle_sk").alias("id"))))).where("id is not null")
    # As a set, what is gathered for one person or vehicle are different cells, not rows, even before the shuffle.
    sets = found.groupBy("kind", "id").agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    counted = sets.groupBy("kind", "cells").agg(F.count("*").alias("n")).unionByName(
        crash.groupBy(cell).agg(F.count("*").alias("n")).select(F.lit("crashes").alias("kind"), F.array("cell").alias("cells"), "n"))

    totals = counted.select("kind", "n", F.inline(F.expr(f"array_distinct(flatten(transform(cells, c -> {_TOTALS})))")))
    keys = ["level", "parish_code", "period", "crash_type"]
    sums = totals.groupBy(*keys).agg(*(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long").alias(kind) for kind in COUNTS))
    roster = parish.select(F.col("parish_code").alias("code"), F.col("parish_description").alias("parish_name")).distinct()
    named = sums.join(roster, F.col("parish_code") == F.col("code"), "left")
    return named.where(f"level = '{STATE}' or code is not null").select("level", "parish_code", "parish_name", "period", "crash_type", *COUNTS)

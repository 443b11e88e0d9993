"""How far the report's counts depend on when and how its records were loaded.

``revisions`` compares today's counts with those that the records loaded before a
given time would have given. ``fault_effects`` compares them with the counts
without repeated records and mistyped parishes. Both counts of a comparison come
from one pass over each fact table: records are first counted by year, measure
and stored (and repaired) parish name, and these small counts are then added up
for the state and the roster parishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.plans.measures import PARISH, STATE
from roadmetrics.plans.report import STATE_AREA
from roadmetrics.sources.loads import assign_parishes

MEASURES = ("fatal_crashes", "injury_crashes", "pdo_crashes", "deaths", "injuries", "dwi_arrests")


def _crash_measure() -> Column:
    return F.lower(F.concat(X.crash_class("crash_severity_code"), F.lit("_crashes")))


def _person_measure() -> Column:
    code = F.col("injury_status_code")
    return F.when(code == X.KILLED, F.lit("deaths")).when(code.isin(*X.INJURED), F.lit("injuries"))


def _printed_for_parish() -> Column:
    """Whether the printed report counts a crash for its parish name: not if it is a PDO crash of an unknown code."""
    known = F.coalesce(F.col("parish_code") != -1, F.lit(False))
    return (_crash_measure() != "pdo_crashes") | known


def revisions(crash: DataFrame, person: DataFrame, arrest: DataFrame, parish: DataFrame, years: Sequence[int], as_of: datetime) -> DataFrame:
    """Counts now and as of a past time, per area, year and measure, from the raw tables.

    A record counts then if it was loaded before ``as_of``, a person only if its
    crash was loaded before it too. So a later time never gives a smaller count.
    """
    first, last = years
    early = F.col("etl_load_ts") < F.lit(as_of)
    both = [F.sum(F.col("early").cast("int")).alias("count_then"), F.count("*").alias("count_now")]
    keys = ["year", "measure", "parish", "printed"]

    crashes = crash.where(F.col("crash_year").between(first, last)).select(
        F.col("crash_year").alias("year"), _crash_measure().alias("measure"), "parish", _printed_for_parish().alias("printed"), early.alias("early"))
    placed = crash.select(F.col("crash_pk").alias("crash_sk"), "parish", early.alias("crash_early"))
    persons = person.where(F.col("crash_year").between(first, last)).select(
        "crash_sk", F.col("crash_year").alias("year"), _person_measure().alias("measure"), early.alias("early")).where("measure is not null")
    persons = persons.join(placed, "crash_sk").select("year", "measure", "parish", F.lit(True).alias("printed"), F.expr("early and crash_early").alias("early"))
    arrests = arrest.where(F.col("arrest_year").between(first, last) & F.col("dwi_code").isin(*X.DWI_CODES)).select(
        F.col("arrest_year").alias("year"), F.lit("dwi_arrests").alias("measure"), "parish", F.lit(True).alias("printed"), early.alias("early"))

    counts = [rows.where("measure is not null").groupBy(*keys).agg(*both) for rows in (crashes, persons, arrests)]
    counted = counts[0].unionByName(counts[1]).unionByName(counts[2])
    out = _by_area(counted, counted.where("printed"), parish, years, ("count_then", "count_now"))
    return out.withColumn("revision", F.col("count_now") - F.col("count_then"))


def fault_effects(crash: DataFrame, person: DataFrame, arrest: DataFrame, parish: DataFrame, years: Sequence[int]) -> DataFrame:
    """Printed counts beside those after two repairs, per area, year and measure, from the raw tables.

    Of person rows equal in every column one counts, and of arrests with one key.
    Crashes and arrests count for the roster parish assigned to them however its
    name was typed, persons for that of their crash; those without one count for
    the state only.
    """
    first, last = years
    keys = ["year", "measure", "parish", "printed", "assigned_name"]
    placed = assign_parishes(crash.select("crash_pk", "crash_year", "crash_severity_code", "parish_code", "parish"), parish, "parish_code")
    crashes = placed.where(F.col("crash_year").between(first, last)).select(
        F.col("crash_year").alias("year"), _crash_measure().alias("measure"), "parish", _printed_for_parish().alias("printed"), "assigned_name", F.lit(1).alias("copies"))

    # Dealt out by crash once: copies meet there, and so do persons and their crash.
    persons = person.where(F.col("crash_year").between(first, last) & _person_measure().isNotNull()).repartition("crash_sk")
    persons = persons.groupBy(*persons.columns).agg(F.count("*").alias("copies")).select(
        "crash_sk", F.col("crash_year").alias("year"), _person_measure().alias("measure"), "copies")
    persons = persons.join(placed.select(F.col("crash_pk").alias("crash_sk"), "parish", "assigned_name"), "crash_sk").withColumn("printed", F.lit(True))

    arrests = arrest.groupBy("arrest_pk").agg(F.max(F.struct("arrest_year", "dwi_code", "parish")).alias("a"), F.count("*").alias("copies"))
    arrests = arrests.select("a.*", "copies").where(F.col("arrest_year").between(first, last) & F.col("dwi_code").isin(*X.DWI_CODES))
    arrests = assign_parishes(arrests, parish).select(
        F.col("arrest_year").alias("year"), F.lit("dwi_arrests").alias("measure"), "parish", F.lit(True).alias("printed"), "assigned_name", "copies")

    both = [F.sum("copies").alias("stored_count"), F.count("*").alias("mended_count")]
    counts = [rows.where("measure is not null").groupBy(*keys).agg(*both) for rows in (crashes, persons, arrests)]
    counted = counts[0].unionByName(counts[1]).unionByName(counts[2])
    named = counted.select("year", "measure", F.inline(F.array(
        F.struct("parish", F.when(F.col("printed"), F.col("stored_count")).otherwise(0).alias("stored_count"), F.lit(0).cast("long").alias("mended_count")),
        F.struct(F.col("assigned_name").alias("parish"), F.lit(0).cast("long").alias("stored_count"), "mended_count"))))
    out = _by_area(counted, named, parish, years, ("stored_count", "mended_count"))
    return out.withColumn("effect", F.col("mended_count") - F.col("stored_count"))


def _by_area(state: DataFrame, named: DataFrame, parish: DataFrame, years: Sequence[int], columns: Sequence[str]) -> DataFrame:
    """Sums for the state and for every roster name, year and measure; 0 where there are no rows."""
    sums = [F.sum(c).cast("long").alias(c) for c in columns]
    found = state.groupBy("year", "measure").agg(*sums).select(F.lit(STATE).alias("level"), F.lit(STATE_AREA).alias("area"), "*").unionByName(
        named.groupBy(F.lit(PARISH).alias("level"), F.col("parish").alias("area"), "year", "measure").agg(*sums))
    areas = parish.where("parish_description is not null").select(F.lit(PARISH).alias("level"), F.col("parish_description").alias("area")).distinct()
    areas = areas.unionByName(parish.sparkSession.createDataFrame([(STATE, STATE_AREA)], areas.schema))
    spine = areas.select("*", X.each_year(*years)).select("*", X.each_of(MEASURES, "measure"))
    out = spine.join(found, ["level", "area", "year", "measure"], "left")
    return out.select("level", "area", "year", "measure", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns))

"""Measures built on the twelve base measures: gap-filled crash counts, the
change of cost and belt use between the last two report years, a wide
profile per parish-year, the statewide excess over the parishes, the parishes
with the highest death rates, driver-population gaps and the agreement of the
alcohol flag with test results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.operators.joins import single_match
from roadmetrics.plans import measures as M
from roadmetrics.plans.inputs import MeasureInputs
from roadmetrics.plans.report import STATE_AREA, area_roster
from roadmetrics.sources.warehouse import Warehouse


def _years(years: Sequence[int]) -> tuple[int, int]:
    first, last = (int(y) for y in years)
    if first > last:
        raise ValueError(f"first year {first} is after last year {last}")
    return first, last


def _by_area(w: Warehouse, years: Sequence[int], measure, value_cols: Sequence[str],
             extra_keys: Sequence[str] = (), parishes: str = M.PARISH) -> DataFrame:
    """A measure at both levels keyed by (level, area, year, extra keys):
    parishes by the name the measure carries, the state as 'state'."""
    parish = measure(w, years, parishes).select(
        F.lit(M.PARISH).alias("level"), F.col("parish_name").alias("area"), "year", *extra_keys, *value_cols
    )
    state = measure(w, years, M.STATE).select(
        F.lit(M.STATE).alias("level"), F.lit(STATE_AREA).alias("area"), "year", *extra_keys, *value_cols
    )
    return state.unionByName(parish)


def crash_counts_gap_filled(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Crash counts for every roster area x year x class.

    Counts of a year without a row are 0 (a NULL young count in an existing
    row stays NULL); the share stays as given, NULL without a row. Parish
    rows attach by exact name, added up over the codes beside it."""
    first, last = _years(years)
    values = _by_area(w, years, M.crashes, ["crashes", "young_crashes", "young_pct"], ["crash_type"], M.NAME)
    values = values.withColumn("_present", F.lit(True))
    spine = area_roster(w, years).select("*", X.each_year(first, last)).select(
        "*", X.each_of(X.CRASH_CLASSES, "crash_type")
    )
    out = spine.join(values, ["level", "area", "year", "crash_type"], "left")
    missing = F.col("_present").isNull()
    return out.select(
        "level", "area", "year", "crash_type",
        F.when(missing, F.lit(0)).otherwise(F.col("crashes")).cast("long").alias("crashes"),
        F.when(missing, F.lit(0)).otherwise(F.col("young_crashes")).cast("long").alias("young_crashes"),
        "young_pct",
    )


def _last_two(w: Warehouse, years: Sequence[int], measure, column: str) -> DataFrame:
    """Per roster area, the value of ``column`` in the last two report years."""
    first, last = _years(years)
    if last - first < 1:
        raise ValueError("a change needs at least two years")
    values = _by_area(w, (last - 1, last), measure, [column])
    values = single_match(values, ["level", "area", "year"], column)
    pivot = values.groupBy("level", "area").agg(
        F.max(F.when(F.col("year") == last - 1, F.col(column))).alias("_old"),
        F.max(F.when(F.col("year") == last, F.col(column))).alias("_new"),
    )
    return area_roster(w, years).join(pivot, ["level", "area"], "left")


def cost_change(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Relative change of cost in millions between the last two years per
    area, both values truncated to whole millions first (a missing year is 0);
    NULL when the truncated old value is 0."""
    both = _last_two(w, years, M.costs, "cost_millions")
    zero = F.lit(0).cast("decimal(18,2)")
    old = F.coalesce(F.col("_old"), zero)
    new = F.coalesce(F.col("_new"), zero)
    return both.select(
        "level", "area", old.alias("old_value"), new.alias("new_value"),
        X.relative_change(old, new, truncate=True).alias("change"),
    )


def belt_point_change(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Change in points of the unrestrained share of drivers killed between
    the last two years per area; a missing year or NULL share counts as 0.00."""
    both = _last_two(w, years, M.safety_belt, "unrestrained_pct")
    zero = F.lit(0).cast("decimal(10,2)")
    old = F.coalesce(F.col("_old"), zero)
    new = F.coalesce(F.col("_new"), zero)
    return both.select(
        "level", "area", old.alias("old_pct"), new.alias("new_pct"),
        (new - old).cast("decimal(10,2)").alias("change"),
    )


def parish_year_profile(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """One wide row per roster parish and year: drivers, fatal crashes, deaths,
    cost in millions and DWI arrests. Counts without a source row are 0;
    drivers and cost stay NULL."""
    first, last = _years(years)
    spine = w.parish.select("parish_code", "parish_name", X.each_year(first, last))
    drivers = M.licensed_drivers(w, years, M.PARISH).select("year", "parish_code", "drivers")
    fatal = (
        M.crashes(w, years, M.PARISH)
        .filter(F.col("crash_type") == "Fatal")
        .select("year", "parish_code", "parish_name", F.col("crashes").alias("fatal_crashes"))
    )
    deaths = (
        M.casualties(w, years, M.PARISH)
        .filter(F.col("injury_status") == "Fatalities")
        .select("year", "parish_code", "parish_name", F.col("persons").alias("deaths"))
    )
    cost = M.costs(w, years, M.PARISH).select("year", "parish_code", "cost_millions")
    dwi = M.dwi_arrests(w, years, M.PARISH).select("year", "parish_name", F.col("arrests").alias("dwi_arrests"))
    out = (
        spine.join(drivers, ["year", "parish_code"], "left")
        .join(fatal, ["year", "parish_code", "parish_name"], "left")
        .join(deaths, ["year", "parish_code", "parish_name"], "left")
        .join(cost, ["year", "parish_code"], "left")
        .join(dwi, ["year", "parish_name"], "left")
    )
    return out.select(
        "year", "parish_code", "parish_name", "drivers",
        F.coalesce("fatal_crashes", F.lit(0)).cast("long").alias("fatal_crashes"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"),
        "cost_millions",
        F.coalesce("dwi_arrests", F.lit(0)).cast("long").alias("dwi_arrests"),
    )


def state_parish_gap(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Per year and class, statewide crashes minus the sum over parish rows
    whose code is on the roster with exactly its roster name."""
    state = M.crashes(w, years, M.STATE).select("year", "crash_type", F.col("crashes").alias("state_crashes"))
    parish = M.crashes(w, years, M.PARISH).join(
        w.parish.select("parish_code", "parish_name"), ["parish_code", "parish_name"], "inner"
    )
    sums = parish.groupBy("year", "crash_type").agg(F.sum("crashes").cast("long").alias("parish_sum"))
    out = state.join(sums, ["year", "crash_type"], "left").withColumn(
        "parish_sum", F.coalesce("parish_sum", F.lit(0)).cast("long")
    )
    return out.select(
        "year", "crash_type", "state_crashes", "parish_sum",
        (F.col("state_crashes") - F.col("parish_sum")).alias("gap"),
    )


def top_parishes_death_rate(w: Warehouse, years: Sequence[int], top: int = 10) -> DataFrame:
    """The ``top`` roster parishes by deaths per 100,000 licensed drivers in
    each year (unrounded rate), ties by name in code-point order.

    The ranking window is partitioned by year and only ever holds one row per
    roster parish."""
    deaths = (
        M.casualties(w, years, M.PARISH)
        .filter(F.col("injury_status") == "Fatalities")
        .join(w.parish.select("parish_code", "parish_name"), ["parish_code", "parish_name"], "inner")
        .select("year", "parish_code", "parish_name", F.col("persons").alias("deaths"))
    )
    drivers = M.licensed_drivers(w, years, M.PARISH).filter(F.col("drivers") > 0).select(
        "year", "parish_code", "drivers"
    )
    rated = deaths.join(drivers, ["year", "parish_code"], "inner").withColumn(
        "rate", F.col("deaths").cast("double") / F.col("drivers").cast("double") * 100000
    )
    order = Window.partitionBy("year").orderBy(F.col("rate").desc(), F.col("parish_name").asc())
    ranked = rated.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("year", "rank", "parish_code", "parish_name", "deaths", "drivers", "rate")


def driver_population_gaps(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Roster parish-years with no licensed-driver rows ('missing') or whose
    licensed drivers sum to 0 ('zero')."""
    first, last = _years(years)
    sums = (
        w.driver_population.filter(F.col("year").between(first, last))
        .groupBy("parish_code", "year")
        .agg(F.sum("licensed_drivers").alias("_drivers"), F.count(F.lit(1)).alias("_rows"))
    )
    spine = w.parish.select("parish_code", "parish_name", X.each_year(first, last))
    out = spine.join(sums, ["parish_code", "year"], "left").withColumn(
        "issue",
        F.when(F.col("_rows").isNull(), F.lit("missing")).when(F.col("_drivers") == 0, F.lit("zero")),
    )
    return out.filter(F.col("issue").isNotNull()).select("parish_code", "parish_name", "year", "issue")


def alcohol_flag_agreement(crash_raw: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the predicted alcohol flag
    against confirmed test results, per crash year and severity class (with
    'Other' for any other value). Only crashes with both flags set count."""
    c = crash_raw.filter(F.col("predicted_alcohol").isNotNull() & F.col("alcohol_confirmed").isNotNull())
    p, a = F.col("predicted_alcohol"), F.col("alcohol_confirmed")
    agg = c.groupBy(
        F.col("crash_year").alias("year"), X.crash_class("crash_severity_code", other="Other").alias("crash_type")
    ).agg(
        X.count_where(p & a).alias("true_pos"),
        X.count_where(p & ~a).alias("false_pos"),
        X.count_where(~p & a).alias("false_neg"),
        X.count_where(~p & ~a).alias("true_neg"),
    )
    tp = F.col("true_pos").cast("double")
    return agg.select(
        "year", "crash_type", "true_pos", "false_pos", "false_neg", "true_neg",
        F.try_divide(tp, (F.col("true_pos") + F.col("false_pos")).cast("double")).alias("precision"),
        F.try_divide(tp, (F.col("true_pos") + F.col("false_neg")).cast("double")).alias("recall"),
    )


def cmv_severity_disagreement(crash_raw: DataFrame) -> DataFrame:
    """Commercial-vehicle crashes whose CMV severity class differs from the
    crash's severity class, counted per crash year and pair of classes."""
    c = crash_raw.filter(F.col("crash_severity_cmv_code").isNotNull()).select(
        "crash_year",
        X.crash_class("crash_severity_code", other="Other").alias("severity_class"),
        X.crash_class("crash_severity_cmv_code", other="Other").alias("cmv_class"),
    )
    return (
        c.filter(F.col("severity_class") != F.col("cmv_class"))
        .groupBy("crash_year", "severity_class", "cmv_class")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


def parish_listing(w: Warehouse, years: Sequence[int]) -> DataFrame:
    """Crashes, casualties, alcohol crashes and CMV crashes of every parish by
    class, as one numbered listing.

    ``position`` counts from 1 by measure, category, parish name (by code points,
    NULL first), year and code. Rows are numbered within each measure and
    category, after the rows of the categories before, so no task sees the whole
    listing."""
    inputs = MeasureInputs(w, years).materialized(["crash_cube", "casualty_counts"])
    parts = (
        ("crashes", M.crashes, "crash_type", "crashes"),
        ("casualties", M.casualties, "injury_status", "persons"),
        ("alcohol_crashes", M.alcohol_crashes, "crash_type", "alcohol_crashes"),
        ("cmv_crashes", M.cmv_crashes, "crash_type", "cmv_crashes"),
    )
    rows = reduce(DataFrame.unionByName, [
        measure(w, years, M.PARISH, inputs).select(
            F.lit(name).alias("measure"), F.col(category).alias("category"), "parish_name", "year", "parish_code",
            F.col(count).alias("count"),
        )
        for name, measure, category, count in parts
    ])
    group = ["measure", "category"]
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*group, (F.sum("_size").over(Window.orderBy(*group)) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("parish_name", "year", "parish_code"))
    return rows.withColumn("_place", place).join(before, group).select(
        (F.col("_before") + F.col("_place")).alias("position"), *group, "parish_name", "year", "parish_code", "count"
    )


def population_rates(w: Warehouse, population: DataFrame, years: Sequence[int]) -> DataFrame:
    """Deaths and injuries per 100,000 residents for the state and every roster
    name, in each year, also where there were none.

    ``population`` has residents by year, parish_code and census tract. A parish
    takes the casualties stored under exactly its name and the residents of its
    code; the rate is NULL without a positive number of residents."""
    first, last = _years(years)
    inputs = MeasureInputs(w, years).materialized(["casualty_counts"])
    persons = _by_area(w, years, lambda *a: M.casualties(*a, inputs), ["persons"], ["injury_status"])
    persons = persons.groupBy("level", "area", "year", "injury_status").agg(F.sum("persons").alias("persons"))
    counted = population.filter(F.col("year").between(first, last)).groupBy("year", "parish_code").agg(
        F.sum("residents").alias("residents")
    )
    state = F.lit(M.STATE).alias("level"), F.lit(STATE_AREA).alias("area")
    parish = F.lit(M.PARISH).alias("level"), F.col("parish_name").alias("area")
    residents = counted.select(*state, "year", "residents").unionByName(
        counted.join(w.parish, "parish_code").select(*parish, "year", "residents")
    ).groupBy("level", "area", "year").agg(F.sum("residents").cast("long").alias("residents"))
    areas = w.parish.sparkSession.range(1).select(*state).unionByName(w.parish.select(*parish).distinct())
    spine = areas.select("*", X.each_year(first, last)).select("*", X.each_of(("Fatalities", "Injuries"), "injury_status"))
    out = spine.join(persons, ["level", "area", "year", "injury_status"], "left").join(
        residents, ["level", "area", "year"], "left"
    ).withColumn("persons", F.coalesce("persons", F.lit(0)).cast("long"))
    return out.select(
        "level", "area", "year", "injury_status", "persons", "residents", X.rate("persons", "residents").alias("per_100k")
    )

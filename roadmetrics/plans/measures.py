"""The twelve yearly measures, each at parish or state level.

Every function takes the warehouse, an inclusive ``(first, last)`` year pair
and ``level`` ("parish" or "state") and returns one DataFrame whose rows are
groups with input rows; missing groups are filled later by the report.

Parish and state are not the same computation: the parish level drops
property-damage crashes of unknown parishes, takes names from the roster for
some measures and counts distinct people and vehicles per parish, while the
state counts distinct values over the whole state. So the state is never
derived by summing parish distinct counts.

All measures regroup the compact shared aggregates of ``MeasureInputs``;
pass one ``inputs`` object to several measures (the report does) so the
fact tables are scanned and joined once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.operators.joins import unique_unit_costs, with_roster
from roadmetrics.plans.inputs import MeasureInputs, inputs_for
from roadmetrics.sources.warehouse import Warehouse

PARISH = "parish"
STATE = "state"
NAME = "name"
"""Parish rows added up by exact parish name, whatever code stands beside it.
Only measures that keep the stored names have this level."""

_AREA_KEYS = {PARISH: ["parish_code", "parish_name"], NAME: ["parish_name"], STATE: []}


def _check_level(level: str, *more: str) -> None:
    if level not in (PARISH, STATE, *more):
        raise ValueError(f"level must be one of {(PARISH, STATE, *more)}, not {level!r}")


def _sum_rows(cond: str | None = None) -> Column:
    """Rows of the aggregate (``rows`` column) where the SQL condition ``cond``
    holds (NULL counts as false); 0 if none. One expression, so building a
    measure stays cheap."""
    if cond is None:
        return F.expr("CAST(coalesce(sum(`rows`), 0) AS BIGINT)")
    return F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN `rows` ELSE 0 END), 0) AS BIGINT)")


def _in(column: str, values) -> str:
    return f"`{column}` IN ({', '.join(repr(v) for v in values)})"


KILLED_SQL = f"`injury_code` = '{X.KILLED}'"
INJURED_SQL = _in("injury_code", X.INJURED)
UNINJURED_SQL = f"`injury_code` = '{X.UNINJURED}'"
FATAL_CLASS_SQL = _in("severity_code", X.FATAL_CODES)
INJURY_CLASS_SQL = _in("severity_code", X.INJURY_CODES)


def licensed_drivers(w: Warehouse, years: Sequence[int], level: str = PARISH,
                     inputs: MeasureInputs | None = None) -> DataFrame:
    """Licensed and young licensed drivers per year (and roster parish), with the young share.

    Rows of all offices are summed. The parish level keeps only codes on the
    roster and takes the roster name; the state sums every row of the year."""
    _check_level(level)
    d = inputs_for(w, years, inputs).drivers
    if level == PARISH:
        out = with_roster(d, w.parish, "inner")
        head = ["year", "parish_code", "parish_name"]
    else:
        out = d.groupBy("year").agg(
            F.sum("drivers").cast("long").alias("drivers"),
            F.sum("young_drivers").cast("long").alias("young_drivers"),
        )
        head = ["year"]
    return out.select(*head, "drivers", "young_drivers", X.percent("young_drivers", "drivers").alias("young_pct"))


def crashes(w: Warehouse, years: Sequence[int], level: str = PARISH,
            inputs: MeasureInputs | None = None) -> DataFrame:
    """Fatal, injury and PDO crashes per year (parish as stored), crashes with a
    young driver and their share.

    ``crash_count`` is ignored: each row is one crash. The young count is NULL
    when every crash of the group has a NULL young-driver flag. At parish
    level PDO crashes of parish -1 or NULL are dropped; the state keeps them."""
    _check_level(level, NAME)
    cube = inputs_for(w, years, inputs).crash_cube.withColumn("crash_type", X.crash_class("severity_code"))
    cube = cube.filter(F.col("crash_type").isNotNull())
    if level != STATE:
        known = F.col("parish_code").isNotNull() & (F.col("parish_code") != -1)
        cube = cube.filter((F.col("crash_type") != "PDO") | known)
    head = _AREA_KEYS[level]
    young = F.when(F.col("young_driver"), F.col("rows")).when(~F.col("young_driver"), F.lit(0))
    agg = cube.groupBy("crash_year", *head, "crash_type").agg(
        F.sum("rows").cast("long").alias("crashes"),
        F.sum(young).cast("long").alias("young_crashes"),
    )
    return agg.select(
        F.col("crash_year").alias("year"), *head, "crash_type", "crashes", "young_crashes",
        X.percent("young_crashes", "crashes").alias("young_pct"),
    )


def casualties(w: Warehouse, years: Sequence[int], level: str = PARISH,
               inputs: MeasureInputs | None = None) -> DataFrame:
    """Persons killed ('Fatalities') and injured ('Injuries') per person year.

    Persons are matched to their crash (orphans drop out), but the person's
    own year selects and groups. Every non-fatal row opens an 'Injuries'
    group, so that group can count 0."""
    _check_level(level, NAME)
    mi = inputs_for(w, years, inputs)
    pc = mi.casualty_counts
    status = F.when(F.col("injury_code") == X.KILLED, F.lit("Fatalities")).otherwise(F.lit("Injuries"))
    head = _AREA_KEYS[level]
    agg = pc.withColumn("injury_status", status).groupBy("person_year", *head, "injury_status").agg(
        _sum_rows(_in("injury_code", (X.KILLED, *X.INJURED))).alias("persons")
    )
    return agg.select(F.col("person_year").alias("year"), *head, "injury_status", "persons")


def casualty_rates(w: Warehouse, years: Sequence[int], level: str = PARISH,
                   inputs: MeasureInputs | None = None) -> DataFrame:
    """Casualties per 100,000 licensed drivers; NULL without a driver count.

    The drivers of a name are those of its roster code, whatever codes stand
    beside the name on crashes."""
    _check_level(level, NAME)
    mi = inputs_for(w, years, inputs)
    cas = casualties(w, years, level, mi)
    drv = licensed_drivers(w, years, PARISH if level == NAME else level, mi)
    keys = ["year", *{PARISH: ["parish_code"], NAME: ["parish_name"], STATE: []}[level]]
    out = cas.join(drv.groupBy(*keys).agg(F.sum("drivers").cast("long").alias("drivers")), keys, "left")
    head = ["year", *_AREA_KEYS[level]]
    return out.select(*head, "injury_status", "persons", "drivers", X.rate("persons", "drivers").alias("per_100k"))


def safety_belt(w: Warehouse, years: Sequence[int], level: str = PARISH,
                inputs: MeasureInputs | None = None) -> DataFrame:
    """Share of drivers killed who wore no belt, per crash year (and parish name).

    Distinct persons are counted per crash parish code; at parish level codes
    then take their roster name (unknown codes merge under NULL) and are
    summed per name. The state counts distinct persons over the whole state."""
    _check_level(level)
    killed = inputs_for(w, years, inputs).killed
    killed = killed.filter((F.col("level") == level) & (F.col("drivers_killed") > 0))
    if level == PARISH:
        named = with_roster(killed, w.parish, "left")
        agg = named.groupBy("crash_year", "parish_name").agg(
            F.sum("drivers_killed").cast("long").alias("drivers_killed"),
            F.sum("unrestrained_killed").cast("long").alias("unrestrained_killed"),
        )
        head = ["parish_name"]
    else:
        agg = killed
        head = []
    return agg.select(
        F.col("crash_year").alias("year"), *head, "drivers_killed", "unrestrained_killed",
        X.percent("unrestrained_killed", "drivers_killed").alias("unrestrained_pct"),
    )


def cost_components(w: Warehouse, years: Sequence[int], level: str = PARISH,
                    inputs: MeasureInputs | None = None) -> DataFrame:
    """The person and vehicle counts behind ``costs``: killed, injured and
    uninjured person rows and distinct vehicles per crash year (and crash
    parish code), for every group with a person joined to a crash."""
    _check_level(level)
    mi = inputs_for(w, years, inputs)
    pc = mi.person_counts
    keys = ["crash_year", "parish_code"] if level == PARISH else ["crash_year"]
    counts = pc.groupBy(*keys).agg(
        _sum_rows(KILLED_SQL).alias("killed"),
        _sum_rows(INJURED_SQL).alias("injured"),
        _sum_rows(UNINJURED_SQL).alias("uninjured"),
    )
    veh = mi.vehicles.filter(F.col("level") == level).select(*keys, "vehicles")
    out = counts.join(veh, keys, "left").withColumn("vehicles", F.coalesce("vehicles", F.lit(0)).cast("long"))
    return out.withColumnRenamed("crash_year", "year")


def costs(w: Warehouse, years: Sequence[int], level: str = PARISH,
          inputs: MeasureInputs | None = None) -> DataFrame:
    """Economic cost of crashes per crash year (and roster parish).

    cost = killed x fatality cost + injured x injury cost + uninjured x
    no-injury cost + distinct vehicles x vehicle cost, with that year's unit
    costs. Returned in millions (2 places) and per licensed driver (0 places),
    both exact and half up. A row needs a unit-cost row and driver rows (and,
    for parishes, a roster entry). A year given twice in the unit costs fails
    the query."""
    _check_level(level)
    mi = inputs_for(w, years, inputs)
    counts = cost_components(w, years, level, mi)
    unit = unique_unit_costs(w.unit_cost)
    keys = ["year", "parish_code"] if level == PARISH else ["year"]
    drv = licensed_drivers(w, years, level, mi)
    drv_cols = [*keys, "parish_name", "drivers"] if level == PARISH else [*keys, "drivers"]
    out = counts.join(unit, "year", "inner").join(drv.select(*drv_cols), keys, "inner")

    def money(n: str, unit_col: str) -> Column:
        return F.col(n).cast("decimal(18,0)") * F.col(unit_col)

    cost = (
        money("killed", "fatality_cost")
        + money("injured", "injury_cost")
        + money("uninjured", "no_injury_cost")
        + money("vehicles", "vehicle_cost")
    ).cast("decimal(28,2)")
    millions = (cost * F.lit(0.000001).cast("decimal(7,6)")).cast("decimal(18,2)")
    per_driver = F.try_divide(cost, F.col("drivers").cast("decimal(20,0)")).cast("decimal(18,0)")
    head = ["year", "parish_code", "parish_name"] if level == PARISH else ["year"]
    return out.select(*head, millions.alias("cost_millions"), per_driver.alias("cost_per_driver"))


ALCOHOL_COHORTS = ("Fatal", "Injury", "Fatal_young", "Injury_young")


def alcohol_crashes(w: Warehouse, years: Sequence[int], level: str = PARISH,
                    inputs: MeasureInputs | None = None) -> DataFrame:
    """Alcohol-flagged crashes in four overlapping cohorts: 'Fatal', 'Injury',
    'Fatal_young', 'Injury_young'. Empty cohorts are absent; at parish level
    the name is as stored and parish -1 and NULL stay."""
    _check_level(level)
    cube = inputs_for(w, years, inputs).crash_cube.filter(F.col("predicted_alcohol"))
    keys = ["crash_year", "parish_code", "parish_name"] if level == PARISH else ["crash_year"]
    agg = cube.groupBy(*keys).agg(
        _sum_rows(FATAL_CLASS_SQL).alias("Fatal"),
        _sum_rows(INJURY_CLASS_SQL).alias("Injury"),
        _sum_rows(f"{FATAL_CLASS_SQL} AND `young_driver`").alias("Fatal_young"),
        _sum_rows(f"{INJURY_CLASS_SQL} AND `young_driver`").alias("Injury_young"),
    )
    long = agg.unpivot(keys, list(ALCOHOL_COHORTS), "crash_type", "alcohol_crashes")
    head = ["parish_code", "parish_name"] if level == PARISH else []
    return long.filter(F.col("alcohol_crashes") > 0).select(
        F.col("crash_year").alias("year"), *head, "crash_type", F.col("alcohol_crashes").cast("long")
    )


def alcohol_shares(w: Warehouse, years: Sequence[int], level: str = PARISH,
                   inputs: MeasureInputs | None = None) -> DataFrame:
    """Alcohol share of fatal and injury crashes, overall and among crashes with
    a young driver, in one pass over the crash aggregate.

    Groups with no alcohol crash are dropped. Shares are doubles rounded half
    to even; the young share is NULL when the group has no young crash."""
    _check_level(level, NAME)
    cube = inputs_for(w, years, inputs).crash_cube.withColumn("crash_type", X.crash_class("severity_code"))
    cube = cube.filter(F.col("crash_type").isin("Fatal", "Injury"))
    head = _AREA_KEYS[level]
    agg = cube.groupBy("crash_year", *head, "crash_type").agg(
        _sum_rows().alias("crashes"),
        _sum_rows("`predicted_alcohol`").alias("alcohol_crashes"),
        _sum_rows("`young_driver`").alias("young_crashes"),
        _sum_rows("`predicted_alcohol` AND `young_driver`").alias("young_alcohol_crashes"),
    )
    return agg.filter(F.col("alcohol_crashes") > 0).select(
        F.col("crash_year").alias("year"), *head, "crash_type", "crashes", "alcohol_crashes", "young_crashes",
        "young_alcohol_crashes",
        X.float_percent("alcohol_crashes", "crashes").alias("alcohol_pct"),
        X.float_percent("young_alcohol_crashes", "young_crashes").alias("young_alcohol_pct"),
    )


def dwi_arrests(w: Warehouse, years: Sequence[int], level: str = PARISH,
                inputs: MeasureInputs | None = None) -> DataFrame:
    """DWI arrests per year (and parish text as stored), those aged 15-24 and their share.

    Only charge codes exactly '2' or '3' count; repeated records count each
    time; a NULL age counts in the total only."""
    _check_level(level)
    first, last = (int(y) for y in years)
    a = w.dwi_arrest.filter(F.col("year").between(first, last) & F.col("dwi_code").isin(*X.DWI_CODES))
    keys = ["year", "parish_name"] if level == PARISH else ["year"]
    lo, hi = X.YOUNG_AGES
    agg = a.groupBy(*keys).agg(
        X.count_where(F.col("age").between(lo, hi)).alias("young_arrests"),
        F.count(F.lit(1)).alias("arrests"),
    )
    return agg.select(*keys, "young_arrests", "arrests", X.percent("young_arrests", "arrests").alias("young_pct"))


def road_users(w: Warehouse, years: Sequence[int], level: str = PARISH,
               inputs: MeasureInputs | None = None) -> DataFrame:
    """Pedestrian, motorcyclist and cyclist deaths per crash year (and parish
    name), each as a share of the distinct persons killed.

    The three counts are rows and may overlap; the denominator is distinct
    persons, counted per crash parish code (state: over the whole state)."""
    _check_level(level)
    mi = inputs_for(w, years, inputs)
    pc = mi.person_counts.filter(F.col("injury_code") == X.KILLED)
    keys = ["crash_year", "parish_code"] if level == PARISH else ["crash_year"]
    deaths = pc.groupBy(*keys).agg(
        _sum_rows(f"`person_type_code` = '{X.PEDESTRIAN}'").alias("pedestrian_deaths"),
        _sum_rows(_in("body_type_code", X.MOTORCYCLE_BODIES)).alias("motorcycle_deaths"),
        _sum_rows(f"`person_type_code` = '{X.CYCLIST}'").alias("bicycle_deaths"),
    )
    people = mi.killed.filter(F.col("level") == level).select(*keys, "fatalities")
    per_code = deaths.join(people, [deaths[k].eqNullSafe(people[k]) for k in keys], "inner").select(
        *[deaths[k] for k in keys], "pedestrian_deaths", "motorcycle_deaths", "bicycle_deaths", "fatalities"
    )
    counts = ["pedestrian_deaths", "motorcycle_deaths", "bicycle_deaths", "fatalities"]
    if level == PARISH:
        named = with_roster(per_code, w.parish, "left")
        per_code = named.groupBy("crash_year", "parish_name").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    head = ["parish_name"] if level == PARISH else []
    return per_code.select(
        F.col("crash_year").alias("year"), *head, *counts,
        *[X.percent(f"{k}_deaths", "fatalities").alias(f"{k}_pct") for k in ("pedestrian", "motorcycle", "bicycle")],
    )


def trains(w: Warehouse, years: Sequence[int], level: str = PARISH,
           inputs: MeasureInputs | None = None) -> DataFrame:
    """Train crashes, and deaths and injuries in train crashes, with shares.

    A train crash has a person with body type 600; train casualties are those
    of crashes flagged as involving a train. Crashes without persons drop out.
    Persons are reduced to one row per crash before the join, so no distinct
    count is needed, and the state is the sum of its parish groups. The death
    share is 0.00 when no one died; the injury share is NULL when no one was
    injured."""
    _check_level(level, NAME)
    mi = inputs_for(w, years, inputs)
    head = _AREA_KEYS[level]
    keys = ["crash_year", *head]
    tc = mi.train_crashes.groupBy(*keys).agg(
        F.sum("crashes").cast("long").alias("crashes"), F.sum("train_crashes").cast("long").alias("train_crashes")
    )
    pc = mi.person_counts
    cas = pc.groupBy(*keys).agg(
        _sum_rows(f"{KILLED_SQL} AND `train_involved`").alias("train_deaths"),
        _sum_rows(KILLED_SQL).alias("_deaths"),
        _sum_rows(f"{INJURED_SQL} AND `train_involved`").alias("train_injuries"),
        _sum_rows(INJURED_SQL).alias("_injuries"),
    )
    out = tc.join(cas, [tc[k].eqNullSafe(cas[k]) for k in keys], "inner").select(
        *[tc[k] for k in keys], "crashes", "train_crashes", "train_deaths", "_deaths", "train_injuries", "_injuries"
    )
    return out.select(
        F.col("crash_year").alias("year"), *head, "crashes", "train_crashes",
        X.percent("train_crashes", "crashes").alias("train_crash_pct"),
        "train_deaths",
        F.coalesce(X.percent("train_deaths", "_deaths"), F.lit(0).cast("decimal(10,2)")).alias("train_death_pct"),
        "train_injuries",
        X.percent("train_injuries", "_injuries").alias("train_injury_pct"),
    )


def cmv_crashes(w: Warehouse, years: Sequence[int], level: str = PARISH,
                inputs: MeasureInputs | None = None) -> DataFrame:
    """Commercial-vehicle crashes per class of the CMV severity code, and their
    share of all crashes of that class of the crash severity code.

    The number is ``sum(crash_count)`` for Fatal and a row count otherwise;
    the share always uses ``sum(crash_count)``. The parish level matches the
    denominator on year, code and class (any name); the state on year and
    class. A name has the crashes of its roster code and those stored under the
    name with another code. Without a denominator a Fatal row stays with a NULL share, while
    Injury and PDO rows are dropped."""
    _check_level(level, NAME)
    cube = inputs_for(w, years, inputs).crash_cube
    head = _AREA_KEYS[level]
    num = cube.withColumn("crash_type", X.crash_class("cmv_severity_code")).filter(
        F.col("crash_type").isNotNull()
    ).groupBy("crash_year", *head, "crash_type").agg(
        F.sum("weight").cast("long").alias("weight"), F.sum("rows").cast("long").alias("n")
    )
    den = cube.withColumn("crash_type", X.crash_class("severity_code")).filter(F.col("crash_type").isNotNull())
    den_keys = ["crash_year", *head[:1]]
    if level == NAME:
        named = with_roster(den.withColumnRenamed("parish_name", "stored_name"), w.parish, "left")
        names = F.array_distinct(F.array_compact(F.array("parish_name", "stored_name")))
        den = named.select("crash_year", "crash_type", "rows", F.explode(names).alias("parish_name"))
    den = den.groupBy(*den_keys, "crash_type").agg(F.sum("rows").cast("long").alias("denominator"))
    out = num.join(den, [*den_keys, "crash_type"], "left")
    out = out.filter((F.col("crash_type") == "Fatal") | F.col("denominator").isNotNull())
    number = F.when(F.col("crash_type") == "Fatal", F.col("weight")).otherwise(F.col("n"))
    return out.select(
        F.col("crash_year").alias("year"), *head, "crash_type", number.cast("long").alias("cmv_crashes"),
        X.percent("weight", "denominator").alias("cmv_pct"),
    )

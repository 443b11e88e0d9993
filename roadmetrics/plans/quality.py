"""Data-quality and linkage checks over the raw warehouse tables: orphans,
crashes without persons, misspelt parish names, code/name pairs, code
profiles, repeated person keys, year mismatches, late loads, per-crash person
summaries and approximate distinct counts and quantiles.

All take raw tables (as read by ``read_raw``) and are plain aggregates and
joins; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X


def orphan_persons(person: DataFrame, crash: DataFrame) -> DataFrame:
    """Person rows (repeats included) whose crash key matches no crash."""
    return person.select("person_pk", "crash_sk", "crash_year").join(
        crash.select(F.col("crash_pk").alias("crash_sk")), "crash_sk", "left_anti"
    ).select("person_pk", "crash_sk", "crash_year")


def crashes_without_persons(crash: DataFrame, person: DataFrame) -> DataFrame:
    """Crashes that no person row references.

    Person keys are de-duplicated first: partial aggregation drops the
    repeats of a crash's persons before the shuffle, and the anti join reuses
    the resulting partitioning on the crash key."""
    referenced = person.select(F.col("crash_sk").alias("crash_pk")).distinct()
    return crash.select("crash_pk", "crash_year", "crash_severity_code").join(referenced, "crash_pk", "left_anti")


def _trimmed_lower(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_parish_names(crash: DataFrame, arrest: DataFrame, parish: DataFrame) -> DataFrame:
    """Stored parish names on crashes and arrests that are not exactly a roster
    name, with their row counts and whether trimming and ignoring case would
    match a roster name. Names are counted first, so only distinct names meet
    the (small) roster."""
    names = crash.select(F.lit("crash").alias("source"), F.col("parish").alias("name")).unionByName(
        arrest.select(F.lit("arrest").alias("source"), F.col("parish").alias("name"))
    )
    counted = names.groupBy("source", "name").agg(F.count(F.lit(1)).alias("rows"))
    roster = parish.select(F.col("parish_description").alias("name"))
    unmatched = counted.join(roster, "name", "left_anti")
    near = roster.select(_trimmed_lower(F.col("name")).alias("_key")).distinct().withColumn("_near", F.lit(True))
    out = unmatched.join(near, _trimmed_lower(unmatched["name"]) == near["_key"], "left")
    return out.select("source", "name", "rows", F.coalesce("_near", F.lit(False)).alias("near_match"))


def parish_code_name_pairs(crash: DataFrame, parish: DataFrame) -> DataFrame:
    """Each (parish code, stored name) pair on crashes with its row count, the
    roster name of the code and whether the stored name is exactly it."""
    pairs = crash.groupBy("parish_code", F.col("parish").alias("parish_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    roster = parish.select("parish_code", F.col("parish_description").alias("roster_name"))
    out = pairs.join(roster, "parish_code", "left")
    same = F.coalesce(F.col("parish_name") == F.col("roster_name"), F.lit(False))
    return out.select("parish_code", "parish_name", "rows", "roster_name", same.alias("is_roster_name"))


# Profiled code columns and the values documented as valid for each; None
# means any non-NULL value is valid.
CODE_COLUMNS = {
    "fact_crash": {
        "crash_severity_code": X.SEVERITY_CODES,
        "crash_severity_cmv_code": X.SEVERITY_CODES,
    },
    "fact_person": {
        "injury_status_code": X.SEVERITY_CODES,
        "person_type_code": X.PERSON_TYPES,
        "body_type_code": None,
    },
    "fact_dwi_arrest": {"dwi_code": X.ARREST_CODES},
}


def code_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every stored value of each code column, NULL being a
    value, flagged valid when it is in the documented set (never for NULL).

    Each table is scanned once: its code columns are stacked into
    (column, value) pairs and counted with partial aggregation."""
    parts = []
    for table, columns in CODE_COLUMNS.items():
        df = tables[table]
        pairs = F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).alias("value")) for c in columns
        ])
        stacked = df.select(F.inline(pairs))
        counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        valid = F.lit(False)
        for c, allowed in columns.items():
            ok = F.col("value").isNotNull() if allowed is None else F.col("value").isin(*allowed)
            valid = F.when(F.col("column_name") == f"{table}.{c}", F.coalesce(ok, F.lit(False))).otherwise(valid)
        parts.append(counted.withColumn("valid", valid))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "value", "rows", "valid")


def repeated_person_keys(person: DataFrame) -> DataFrame:
    """Person keys on more than one row, with their row count, distinct rows
    (over all columns, NULLs equal) and distinct vehicles.

    Keys are counted alone first, and only rows of repeated keys are compared:
    these are collapsed to distinct rows with their multiplicity, then summed
    per key."""
    repeated = person.groupBy(F.col("person_pk").alias("_pk")).count().filter("count > 1")
    person = person.join(repeated, F.col("person_pk").eqNullSafe(F.col("_pk")), "left_semi")
    distinct_rows = person.groupBy(*person.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("person_pk").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("vehicle_sk").alias("vehicles"),
    )
    return per_key.filter(F.col("rows") > 1)


def person_year_mismatch(person: DataFrame, crash: DataFrame) -> DataFrame:
    """Persons whose own year differs from their crash's year, counted by both years."""
    j = person.select("crash_sk", F.col("crash_year").alias("person_year")).join(
        crash.select(F.col("crash_pk").alias("crash_sk"), "crash_year"), "crash_sk", "inner"
    )
    return (
        j.filter(F.col("crash_year") != F.col("person_year"))
        .groupBy("crash_year", "person_year")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def _utc_day(ts):
    """Days since 1970-01-01 of a timestamp's UTC date, whatever the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def late_loads(crash: DataFrame, days: int = 180) -> DataFrame:
    """Crashes loaded more than ``days`` days after the crash date (taken as
    midnight UTC), with the lag in whole days to the UTC date of loading."""
    crash_day = F.unix_date(F.col("crash_date"))
    limit_micros = (crash_day.cast("long") + days) * F.lit(86_400_000_000)
    late = crash.filter(F.unix_micros(F.col("etl_load_ts")) > limit_micros)
    return late.select(
        "crash_pk", "crash_year", "crash_date", "etl_load_ts",
        (_utc_day(F.col("etl_load_ts")) - crash_day).cast("int").alias("lag_days"),
    )


def crash_person_summary(crash: DataFrame, person: DataFrame) -> DataFrame:
    """Per crash: linked person rows (repeats count), killed, injured and
    distinct vehicles; 0 for crashes without persons. Persons are aggregated
    per crash key before the join, so the join sees one row per crash."""
    per_crash = person.groupBy(F.col("crash_sk").alias("crash_pk")).agg(
        F.count(F.lit(1)).alias("persons"),
        X.count_where(F.col("injury_status_code") == X.KILLED).alias("killed"),
        X.count_where(F.col("injury_status_code").isin(*X.INJURED)).alias("injured"),
        F.count_distinct("vehicle_sk").alias("vehicles"),
    )
    out = crash.select("crash_pk", "crash_year").join(per_crash, "crash_pk", "left")
    return out.select(
        "crash_pk", "crash_year",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("persons", "killed", "injured", "vehicles")],
    )


def approx_distinct_vehicles(crash: DataFrame, person: DataFrame, years: Sequence[int],
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per crash year and crash
    parish code (relative standard deviation ``rsd``); 0 when none."""
    first, last = (int(y) for y in years)
    c = crash.filter(F.col("crash_year").between(first, last)).select(
        F.col("crash_pk").alias("crash_sk"), F.col("crash_year").alias("year"), "parish_code"
    )
    j = person.select("crash_sk", "vehicle_sk").join(c, "crash_sk", "inner")
    return j.groupBy("year", "parish_code").agg(
        F.approx_count_distinct("vehicle_sk", rsd).cast("long").alias("vehicles_est")
    )


def approx_arrest_age_quantiles(arrest: DataFrame, years: Sequence[int], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile age of DWI arrestees per year
    and parish text, from mergeable quantile summaries (rank error about
    1/``accuracy`` of the group size); the arrest count is exact."""
    first, last = (int(y) for y in years)
    a = arrest.filter(
        F.col("arrest_year").between(first, last)
        & F.col("dwi_code").isin(*X.DWI_CODES)
        & F.col("age").isNotNull()
    )
    agg = a.groupBy(F.col("arrest_year").alias("year"), F.col("parish").alias("parish_name")).agg(
        F.count(F.lit(1)).alias("arrests"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "year", "parish_name", "arrests",
        F.col("_q")[0].cast("int").alias("median_age"), F.col("_q")[1].cast("int").alias("p90_age"),
    )

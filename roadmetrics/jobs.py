"""Runnable jobs: each takes a session and the folder holding the warehouse
tables and returns the job's result as a DataFrame.

The measure jobs cover the standard report window (``DEFAULT_YEARS``). Jobs
that write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roadmetrics import DEFAULT_YEARS
from roadmetrics.plans import cube as C
from roadmetrics.plans import derived as D
from roadmetrics.plans import forecast as FC
from roadmetrics.plans import measures as M
from roadmetrics.plans import model as ML
from roadmetrics.plans import quality as Q
from roadmetrics.plans import report as R
from roadmetrics.plans import revisions as RV
from roadmetrics.plans import sketches as SK
from roadmetrics.plans import stored as SQ
from roadmetrics.session import job_dir, run_dir
from roadmetrics.sources import loads as L
from roadmetrics.sources import release as RL
from roadmetrics.sources import sinks
from roadmetrics.sources.warehouse import RAW_SCHEMAS, load_warehouse, read_raw
from roadmetrics.streaming import streams as S

YEARS = DEFAULT_YEARS


def parish_licensed_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Licensed and young drivers per roster parish and year."""
    return M.licensed_drivers(load_warehouse(spark, source), YEARS, M.PARISH)


def state_licensed_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Licensed and young drivers statewide per year."""
    return M.licensed_drivers(load_warehouse(spark, source), YEARS, M.STATE)


def parish_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Fatal, injury and PDO crashes per parish and year, with young-driver share."""
    return M.crashes(load_warehouse(spark, source), YEARS, M.PARISH)


def state_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Fatal, injury and PDO crashes statewide per year, with young-driver share."""
    return M.crashes(load_warehouse(spark, source), YEARS, M.STATE)


def parish_casualties(spark: SparkSession, source: str) -> DataFrame:
    """Persons killed and injured per parish and person year."""
    return M.casualties(load_warehouse(spark, source), YEARS, M.PARISH)


def state_casualties(spark: SparkSession, source: str) -> DataFrame:
    """Persons killed and injured statewide per person year."""
    return M.casualties(load_warehouse(spark, source), YEARS, M.STATE)


def parish_casualty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Deaths and injuries per 100,000 licensed drivers per parish and year."""
    return M.casualty_rates(load_warehouse(spark, source), YEARS, M.PARISH)


def state_casualty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Deaths and injuries per 100,000 licensed drivers statewide per year."""
    return M.casualty_rates(load_warehouse(spark, source), YEARS, M.STATE)


def parish_safety_belt(spark: SparkSession, source: str) -> DataFrame:
    """Share of drivers killed without a belt per parish name and crash year."""
    return M.safety_belt(load_warehouse(spark, source), YEARS, M.PARISH)


def state_safety_belt(spark: SparkSession, source: str) -> DataFrame:
    """Share of drivers killed without a belt statewide per crash year."""
    return M.safety_belt(load_warehouse(spark, source), YEARS, M.STATE)


def parish_costs(spark: SparkSession, source: str) -> DataFrame:
    """Economic cost of crashes per roster parish and year."""
    return M.costs(load_warehouse(spark, source), YEARS, M.PARISH)


def state_costs(spark: SparkSession, source: str) -> DataFrame:
    """Economic cost of crashes statewide per year."""
    return M.costs(load_warehouse(spark, source), YEARS, M.STATE)


def parish_alcohol_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Alcohol-flagged crashes per parish and year in four cohorts."""
    return M.alcohol_crashes(load_warehouse(spark, source), YEARS, M.PARISH)


def state_alcohol_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Alcohol-flagged crashes statewide per year in four cohorts."""
    return M.alcohol_crashes(load_warehouse(spark, source), YEARS, M.STATE)


def parish_alcohol_shares(spark: SparkSession, source: str) -> DataFrame:
    """Alcohol share of fatal and injury crashes per parish and year."""
    return M.alcohol_shares(load_warehouse(spark, source), YEARS, M.PARISH)


def state_alcohol_shares(spark: SparkSession, source: str) -> DataFrame:
    """Alcohol share of fatal and injury crashes statewide per year."""
    return M.alcohol_shares(load_warehouse(spark, source), YEARS, M.STATE)


def parish_dwi_arrests(spark: SparkSession, source: str) -> DataFrame:
    """DWI arrests per parish name and year, with the young share."""
    return M.dwi_arrests(load_warehouse(spark, source), YEARS, M.PARISH)


def state_dwi_arrests(spark: SparkSession, source: str) -> DataFrame:
    """DWI arrests statewide per year, with the young share."""
    return M.dwi_arrests(load_warehouse(spark, source), YEARS, M.STATE)


def parish_road_users(spark: SparkSession, source: str) -> DataFrame:
    """Pedestrian, motorcyclist and cyclist deaths per parish name and year."""
    return M.road_users(load_warehouse(spark, source), YEARS, M.PARISH)


def state_road_users(spark: SparkSession, source: str) -> DataFrame:
    """Pedestrian, motorcyclist and cyclist deaths statewide per year."""
    return M.road_users(load_warehouse(spark, source), YEARS, M.STATE)


def parish_trains(spark: SparkSession, source: str) -> DataFrame:
    """Train crashes and train-crash casualties per parish and year."""
    return M.trains(load_warehouse(spark, source), YEARS, M.PARISH)


def state_trains(spark: SparkSession, source: str) -> DataFrame:
    """Train crashes and train-crash casualties statewide per year."""
    return M.trains(load_warehouse(spark, source), YEARS, M.STATE)


def parish_cmv_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Commercial-vehicle crashes per class, parish and year, with their share."""
    return M.cmv_crashes(load_warehouse(spark, source), YEARS, M.PARISH)


def state_cmv_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Commercial-vehicle crashes per class statewide per year, with their share."""
    return M.cmv_crashes(load_warehouse(spark, source), YEARS, M.STATE)


def area_roster(spark: SparkSession, source: str) -> DataFrame:
    """The state and every roster parish with driver rows in the report years."""
    return R.area_roster(load_warehouse(spark, source), YEARS)


def report_page_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Page number of each area in the combined report."""
    return R.page_numbers(R.area_roster(load_warehouse(spark, source), YEARS))


def report_metrics(spark: SparkSession, source: str) -> DataFrame:
    """All 46 metrics for every area and report year, with their change."""
    return R.report_metrics(load_warehouse(spark, source), YEARS)


def report_full(spark: SparkSession, source: str) -> DataFrame:
    """The 58-row page grid of every area with its page number."""
    return R.report_full(load_warehouse(spark, source), YEARS)


def report_backfill_windows(spark: SparkSession, source: str) -> DataFrame:
    """Report metrics for every five-year window the crash years cover."""
    return R.backfill_windows(load_warehouse(spark, source))


def section_licensed_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Formatted licensed-driver section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "licensed_drivers")


def section_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Formatted crash section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "crashes")


def section_casualties(spark: SparkSession, source: str) -> DataFrame:
    """Formatted deaths-and-injuries section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "casualties")


def section_safety_belt(spark: SparkSession, source: str) -> DataFrame:
    """Formatted safety-belt section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "safety_belt")


def section_costs(spark: SparkSession, source: str) -> DataFrame:
    """Formatted cost section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "costs")


def section_alcohol(spark: SparkSession, source: str) -> DataFrame:
    """Formatted alcohol-related crash section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "alcohol")


def section_dwi_arrests(spark: SparkSession, source: str) -> DataFrame:
    """Formatted DWI-arrest section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "dwi_arrests")


def section_road_users(spark: SparkSession, source: str) -> DataFrame:
    """Formatted pedestrian, motorcycle and bicycle section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "road_users")


def section_trains(spark: SparkSession, source: str) -> DataFrame:
    """Formatted train section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "trains")


def section_cmv(spark: SparkSession, source: str) -> DataFrame:
    """Formatted commercial-vehicle section for every area."""
    return R.section(load_warehouse(spark, source), YEARS, "cmv")


# ---------------------------------------------------------------- derived measures


def crash_counts_gap_filled(spark: SparkSession, source: str) -> DataFrame:
    """Crash counts per area, year and class with every year present."""
    return D.crash_counts_gap_filled(load_warehouse(spark, source), YEARS)


def cost_change(spark: SparkSession, source: str) -> DataFrame:
    """Change of crash cost in millions between the last two report years per area."""
    return D.cost_change(load_warehouse(spark, source), YEARS)


def belt_point_change(spark: SparkSession, source: str) -> DataFrame:
    """Change in points of the unbelted share of drivers killed per area."""
    return D.belt_point_change(load_warehouse(spark, source), YEARS)


def parish_year_profile(spark: SparkSession, source: str) -> DataFrame:
    """One wide row per roster parish and report year."""
    return D.parish_year_profile(load_warehouse(spark, source), YEARS)


def state_parish_gap(spark: SparkSession, source: str) -> DataFrame:
    """Statewide crashes minus the sum over roster parishes, per year and class."""
    return D.state_parish_gap(load_warehouse(spark, source), YEARS)


def top_parishes_death_rate(spark: SparkSession, source: str) -> DataFrame:
    """The ten roster parishes with the highest death rates in each report year."""
    return D.top_parishes_death_rate(load_warehouse(spark, source), YEARS)


def driver_population_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Roster parish-years with no or zero licensed drivers."""
    return D.driver_population_gaps(load_warehouse(spark, source), YEARS)


def alcohol_flag_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Agreement of the predicted alcohol flag with confirmed tests."""
    return D.alcohol_flag_agreement(read_raw(spark, source, "fact_crash"))


def cmv_severity_disagreement(spark: SparkSession, source: str) -> DataFrame:
    """CMV crashes whose CMV severity class differs from the crash's."""
    return D.cmv_severity_disagreement(read_raw(spark, source, "fact_crash"))


# ---------------------------------------------------------------- data quality


def orphan_persons(spark: SparkSession, source: str) -> DataFrame:
    """Person rows whose crash key matches no crash."""
    return Q.orphan_persons(read_raw(spark, source, "fact_person"), read_raw(spark, source, "fact_crash"))


def crashes_without_persons(spark: SparkSession, source: str) -> DataFrame:
    """Crashes that have no person row."""
    return Q.crashes_without_persons(read_raw(spark, source, "fact_crash"), read_raw(spark, source, "fact_person"))


def unmatched_parish_names(spark: SparkSession, source: str) -> DataFrame:
    """Parish names on crashes and arrests that are not exactly a roster name."""
    return Q.unmatched_parish_names(
        read_raw(spark, source, "fact_crash"), read_raw(spark, source, "fact_dwi_arrest"),
        read_raw(spark, source, "ref_parish"),
    )


def parish_code_name_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Parish code and name pairs used on crashes, against the roster."""
    return Q.parish_code_name_pairs(read_raw(spark, source, "fact_crash"), read_raw(spark, source, "ref_parish"))


def code_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Counts of every stored value of each code column, with validity."""
    tables = {t: read_raw(spark, source, t) for t in ("fact_crash", "fact_person", "fact_dwi_arrest")}
    return Q.code_value_profile(tables)


def repeated_person_keys(spark: SparkSession, source: str) -> DataFrame:
    """Person keys on more than one row."""
    return Q.repeated_person_keys(read_raw(spark, source, "fact_person"))


def person_year_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Persons whose year differs from their crash's year."""
    return Q.person_year_mismatch(read_raw(spark, source, "fact_person"), read_raw(spark, source, "fact_crash"))


def late_crash_loads(spark: SparkSession, source: str) -> DataFrame:
    """Crashes loaded more than 180 days after the crash date."""
    return Q.late_loads(read_raw(spark, source, "fact_crash"), 180)


def crash_person_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per crash, linked persons, killed, injured and distinct vehicles."""
    return Q.crash_person_summary(read_raw(spark, source, "fact_crash"), read_raw(spark, source, "fact_person"))


def approx_distinct_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct vehicles per crash parish code and year."""
    return Q.approx_distinct_vehicles(
        read_raw(spark, source, "fact_crash"), read_raw(spark, source, "fact_person"), YEARS
    )


def report_rates_by_population(spark: SparkSession, source: str) -> DataFrame:
    """Deaths and injuries per 100,000 residents, state and parishes."""
    population = read_raw(spark, source, "fact_resident_population")
    return D.population_rates(load_warehouse(spark, source), population, YEARS)


def alcohol_crash_costs(spark: SparkSession, source: str) -> DataFrame:
    """Cost of alcohol-flagged crashes and their share of all crash costs, state and parishes."""
    return SQ.alcohol_crash_costs(load_warehouse(spark, source), YEARS)


def approx_arrest_age_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th-percentile age of DWI arrestees."""
    return Q.approx_arrest_age_quantiles(read_raw(spark, source, "fact_dwi_arrest"), YEARS)


# ---------------------------------------------------------------- loads that write tables


def _conform_job(spark: SparkSession, source: str, name: str, job: str) -> DataFrame:
    raw_table = {"crash": "fact_crash", "person": "fact_person", "driver_population": "fact_parish_normalized_data",
                 "parish": "ref_parish", "unit_cost": "fact_state_stats", "dwi_arrest": "fact_dwi_arrest"}[name]
    raw = read_raw(spark, source, raw_table)
    if name == "parish":
        L.check_roster(raw)
    if name == "unit_cost":
        L.check_unit_costs(raw)
    out = f"{run_dir(spark, job)}/{name}"
    L.write_conformed(raw, name, out)
    return L.read_table(spark, out, L.conformed_schema(name))


def conform_crash(spark: SparkSession, source: str) -> DataFrame:
    """Writes the conformed crash table, partitioned by crash year."""
    return _conform_job(spark, source, "crash", "conform_crash")


def conform_person(spark: SparkSession, source: str) -> DataFrame:
    """Writes the conformed person table, partitioned by person year."""
    return _conform_job(spark, source, "person", "conform_person")


def conform_driver_population(spark: SparkSession, source: str) -> DataFrame:
    """Writes the conformed licensed-driver table."""
    return _conform_job(spark, source, "driver_population", "conform_driver_population")


def conform_unit_cost(spark: SparkSession, source: str) -> DataFrame:
    """Checks one row per year and writes the conformed unit-cost table."""
    return _conform_job(spark, source, "unit_cost", "conform_unit_cost")


def conform_parish(spark: SparkSession, source: str) -> DataFrame:
    """Checks codes and names are one-to-one and writes the conformed roster."""
    return _conform_job(spark, source, "parish", "conform_parish")


def conform_dwi_arrest(spark: SparkSession, source: str) -> DataFrame:
    """Writes the conformed arrest table, partitioned by year."""
    return _conform_job(spark, source, "dwi_arrest", "conform_dwi_arrest")


def arrest_dedupe_load(spark: SparkSession, source: str) -> DataFrame:
    """Writes the arrest table with one row per record key."""
    out = f"{run_dir(spark, 'arrest_dedupe_load')}/dwi_arrest"
    L.write_table(L.dedupe_by_key(read_raw(spark, source, "fact_dwi_arrest"), "arrest_pk"), out)
    return L.read_table(spark, out, RAW_SCHEMAS["fact_dwi_arrest"])


def person_dedupe_load(spark: SparkSession, source: str) -> DataFrame:
    """Writes the person table without exact repeated rows."""
    out = f"{run_dir(spark, 'person_dedupe_load')}/person"
    L.write_table(L.dedupe_rows(read_raw(spark, source, "fact_person")), out)
    return L.read_table(spark, out, RAW_SCHEMAS["fact_person"])


def crash_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Writes clean crashes and quarantined crashes; returns the quarantined keys and reasons."""
    base = run_dir(spark, "crash_quarantine")
    L.split_quarantine(
        read_raw(spark, source, "fact_crash"), read_raw(spark, source, "ref_parish"),
        f"{base}/crash", f"{base}/quarantine",
    )
    return spark.read.parquet(f"{base}/quarantine").select("crash_pk", "reason")


def parish_name_repair(spark: SparkSession, source: str) -> DataFrame:
    """Writes crashes and arrests with their roster parish, however its name was typed; returns the assignments."""
    base = run_dir(spark, "parish_name_repair")
    roster = read_raw(spark, source, "ref_parish")
    arrests = L.dedupe_by_key(read_raw(spark, source, "fact_dwi_arrest"), "arrest_pk")
    L.write_table(L.assign_parishes(read_raw(spark, source, "fact_crash"), roster, "parish_code"), f"{base}/crash")
    L.write_table(L.assign_parishes(arrests, roster), f"{base}/arrest")
    written = [
        spark.read.parquet(f"{base}/{name}").selectExpr(
            f"'{name}' AS source", f"{name}_pk AS record_key", "assigned_code AS parish_code",
            "assigned_name AS parish_name", "matched_by",
        )
        for name in ("crash", "arrest")
    ]
    return written[0].unionByName(written[1])


def crash_incremental_merge(spark: SparkSession, source: str) -> DataFrame:
    """Upserts crashes month by month of load time into a crash table; returns the table."""
    target = job_dir(spark, "crash_incremental_merge", source)
    return L.merge_crash_batches(spark, read_raw(spark, source, "fact_crash"), target)


def alcohol_involvement_model(spark: SparkSession, source: str) -> DataFrame:
    """Fits and saves the alcohol model, writes scores for every crash and returns them."""
    base = run_dir(spark, "alcohol_involvement_model")
    crash = read_raw(spark, source, "fact_crash")
    model = ML.fit(crash)
    model.write().save(f"{base}/model")
    L.write_table(ML.score(model, crash), f"{base}/scores")
    return spark.read.parquet(f"{base}/scores").select("crash_pk", "score")


def warehouse_release(spark: SparkSession, source: str) -> DataFrame:
    """Publishes crashes, persons and arrests as one release; returns its rows by table and reason."""
    raw = [read_raw(spark, source, name) for name in ("fact_crash", "fact_person", "fact_dwi_arrest", "ref_parish")]
    target = job_dir(spark, "warehouse_release", source)
    RL.publish_release(spark, *raw, target)
    return RL.release_counts(spark, RL.current_release(spark, target))


# ---------------------------------------------------------------- counts over load time

AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)
"""The past time with which today's counts are compared."""


def report_revisions(spark: SparkSession, source: str) -> DataFrame:
    """The report's counts as of a past time beside today's."""
    raw = [read_raw(spark, source, name) for name in ("fact_crash", "fact_person", "fact_dwi_arrest", "ref_parish")]
    return RV.revisions(*raw, YEARS, AS_OF)


def report_fault_effects(spark: SparkSession, source: str) -> DataFrame:
    """The report's counts beside those without repeated records and mistyped parishes."""
    raw = [read_raw(spark, source, name) for name in ("fact_crash", "fact_person", "fact_dwi_arrest", "ref_parish")]
    return RV.fault_effects(*raw, YEARS)


def late_crash_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Crashes per month as loaded by a past time and as expected once all have arrived."""
    return FC.expected_crashes(read_raw(spark, source, "fact_crash"), AS_OF)


def rolling_year_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct vehicles and casualties of every twelve months, merged from stored monthly sketches."""
    path = run_dir(spark, "monthly-sketches")
    sketches = SK.monthly_sketches(read_raw(spark, source, "fact_crash"), read_raw(spark, source, "fact_person"))
    L.write_table(sketches, path)
    stored = spark.read.schema(sketches.schema).parquet(path)
    return SK.rolling_estimates(stored, read_raw(spark, source, "ref_parish"))


def casualty_cube(spark: SparkSession, source: str) -> DataFrame:
    """Writes crashes, casualties and vehicles of every period, area and class; returns what was written."""
    out = f"{run_dir(spark, 'casualty_cube')}/cube"
    L.write_table(C.casualty_cube(*(read_raw(spark, source, name) for name in ("fact_crash", "fact_person", "ref_parish"))), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- report outputs


def report_write_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as one folder per area; returns what was written."""
    out = f"{run_dir(spark, 'report_write_by_area')}/report"
    sinks.write_by_area(R.report_full(load_warehouse(spark, source), YEARS), out)
    return spark.read.parquet(out)


def report_write_combined(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as one ordered output; returns what was written."""
    out = f"{run_dir(spark, 'report_write_combined')}/report"
    sinks.write_combined(R.report_full(load_warehouse(spark, source), YEARS), out)
    return spark.read.parquet(out)


def sorted_measure_export(spark: SparkSession, source: str) -> DataFrame:
    """Writes the parish counts by class as one numbered listing; returns what was written."""
    out = f"{run_dir(spark, 'sorted_measure_export')}/listing"
    sinks.write_listing(D.parish_listing(load_warehouse(spark, source), YEARS), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- streams


def stream_crash_counts(spark: SparkSession, source: str) -> DataFrame:
    """Running crash counts per year and class from the crash stream."""
    return S.run_crash_counts(spark, source, job_dir(spark, "stream_crash_counts", source))


def stream_arrest_dedupe(spark: SparkSession, source: str) -> DataFrame:
    """The arrest stream with repeated records dropped."""
    return S.run_arrest_dedupe(spark, source, job_dir(spark, "stream_arrest_dedupe", source))


def stream_deaths_by_parish(spark: SparkSession, source: str) -> DataFrame:
    """Running deaths per crash year and parish code from the person stream."""
    return S.run_deaths_by_parish(
        spark, source, job_dir(spark, "stream_deaths_by_parish", source), read_raw(spark, source, "fact_crash")
    )


def stream_late_crash_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Alerts for crashes arriving more than 180 days after the crash date."""
    return S.run_late_crash_alerts(spark, source, job_dir(spark, "stream_late_crash_alerts", source))


def stream_daily_loads(spark: SparkSession, source: str) -> DataFrame:
    """Crashes loaded per UTC day and class, in one-day windows of load time."""
    return S.run_daily_loads(spark, source, job_dir(spark, "stream_daily_loads", source))

"""Counts that depend on load times: revisions, the forecast of late crashes and the log of changes."""

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadmetrics.plans.changes import apply_loads, change_log, counts_after_loads
from roadmetrics.plans.cube import casualty_cube
from roadmetrics.plans.forecast import expected_crashes
from roadmetrics.plans.revisions import revisions
from roadmetrics.sources.warehouse import read_raw

YEARS = (2019, 2023)


def at(year, month, day=1):
    return datetime(year, month, day, tzinfo=timezone.utc)


def test_a_later_time_never_lowers_a_count(spark, sf0001):
    raw = [read_raw(spark, sf0001, name) for name in ("fact_crash", "fact_person", "fact_dwi_arrest", "ref_parish")]
    keys = ["level", "area", "year", "measure"]
    counts = [{tuple(r[k] for k in keys): r for r in revisions(*raw, YEARS, when).collect()} for when in (at(2015, 1), at(2021, 3), at(2023, 9), at(2035, 1))]
    assert all(r.count_then == 0 for r in counts[0].values()) and all(r.revision == 0 for r in counts[-1].values())
    assert all(a[k].count_then <= b[k].count_then for a, b in zip(counts, counts[1:]) for k in a)
    assert any(r.revision for r in counts[2].values())


def test_late_crashes_are_foreseen_from_earlier_loads_alone(spark, data_root):
    crash, when = read_raw(spark, str(data_root / "sf0.1"), "fact_crash"), at(2024, 7)
    out = {(r.crash_month, r.crash_type): r for r in expected_crashes(crash, when).collect()}
    assert out == {(r.crash_month, r.crash_type): r for r in expected_crashes(crash.where(F.col("etl_load_ts") < F.lit(when)), when).collect()}
    assert max(m for m, _ in out) == datetime(2024, 6, 1).date() and all(r.expected >= r.loaded for r in out.values())
    final = expected_crashes(crash, at(2040, 1))  # by then all has come, so nothing more is expected
    final = {(r.crash_month, r.crash_type): r for r in final.where("loaded > 0").collect()}
    assert all(abs(r.expected - r.loaded) < 1e-6 for r in final.values())
    for kind in ("Injury", "PDO"):
        missing = sum(final[k].loaded - r.loaded for k, r in out.items() if k[1] == kind and k in final)
        wrong = sum(abs(r.expected - (final[k].loaded if k in final else 0)) for k, r in out.items() if k[1] == kind)
        assert missing >= 200 and wrong <= missing / 4


@pytest.fixture
def history(spark):
    """A fatal crash in parish 1 that moves to parish 2 and is withdrawn; one person dies in it, loaded twice, once late."""
    crash = [(1, 2020, 1, "100", at(2020, 1, 9), False), (1, 2020, 2, "100", at(2020, 3, 2), False), (1, 2020, 2, "100", at(2020, 6, 2), True),
             (2, 2020, None, "104", at(2020, 1, 9), False), (3, 2020, None, "101", at(2020, 2, 9), False), (3, 2020, 5, "102", at(2020, 2, 10), False)]
    versions = spark.createDataFrame(crash, "crash_pk long, crash_year int, parish_code int, crash_severity_code string, etl_load_ts timestamp, withdrawn boolean")
    person = spark.createDataFrame([(1, 2020, "100", at(2020, 2, 1)), (1, 2020, "100", at(2020, 4, 1)), (7, 2020, "100", at(2020, 1, 1))],
                                   "crash_sk long, crash_year int, injury_status_code string, etl_load_ts timestamp")
    return versions, person


LOG = {
    ("2020-01", 1, "fatal_crashes", 0, 1), ("2020-02", 1, "deaths", 0, 1), ("2020-02", 5, "injury_crashes", 0, 1),
    ("2020-03", 1, "fatal_crashes", 1, 0), ("2020-03", 2, "fatal_crashes", 0, 1), ("2020-03", 1, "deaths", 1, 0), ("2020-03", 2, "deaths", 0, 1),
    ("2020-04", 2, "deaths", 1, 2), ("2020-06", 2, "fatal_crashes", 1, 0), ("2020-06", 2, "deaths", 2, 0)}


def logged(spark, target):
    rows = [(f"{r.load_month:%Y-%m}", r.parish_code, r.measure, r.old_count, r.new_count) for r in change_log(spark, target).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_log_of_a_moved_and_withdrawn_crash(spark, history, scratch):
    apply_loads(spark, *history, YEARS, scratch)
    assert logged(spark, scratch) == LOG
    after = {(f"{r.load_month:%m}", r.parish_code, r.measure): r["count"] for r in counts_after_loads(spark, scratch).collect()}
    assert after["05", 2, "deaths"] == 2 and after["06", 5, "injury_crashes"] == 1 and ("06", 2, "deaths") not in after


def test_loads_one_by_one_and_twice_give_the_same_log(spark, history, scratch):
    for when in (at(2020, 2), at(2020, 4), at(2020, 4), at(2020, 5), at(2021, 1), at(2021, 1)):
        apply_loads(spark, *(table.where(F.col("etl_load_ts") < F.lit(when)) for table in history), YEARS, scratch)
    assert logged(spark, scratch) == LOG


def test_crashes_count_once_whatever_their_persons_and_without_a_key(spark, scratch):
    when = at(2020, 1)
    versions = spark.createDataFrame([(1, 2020, 4, "101", when, False), (None, 2020, 4, "100", when, False)],
                                     "crash_pk long, crash_year int, parish_code int, crash_severity_code string, etl_load_ts timestamp, withdrawn boolean")
    rows = [(1, 2020, "100", when), (1, 2020, "101", when), (1, 2020, "101", at(2020, 2)), (1, 2021, "103", when), (1, 2020, None, when), (None, 2020, "100", when)]
    person = spark.createDataFrame(rows, "crash_sk long, crash_year int, injury_status_code string, etl_load_ts timestamp")
    apply_loads(spark, versions, person, YEARS, scratch)
    got = {(r.load_month.month, r.year, r.measure, r.old_count, r.new_count) for r in change_log(spark, scratch).collect()}
    assert got == {(1, 2020, "fatal_crashes", 0, 1), (1, 2020, "injury_crashes", 0, 1), (1, 2020, "deaths", 0, 1), (1, 2020, "injuries", 0, 1),
                   (2, 2020, "injuries", 1, 2), (1, 2021, "injuries", 0, 1)}


def test_tables_are_read_for_the_newest_load_and_once_for_all_counts(spark, history, scratch):
    seen = [spark.sparkContext.accumulator(0) for _ in history]

    def counted(table, number):
        def met(row):
            number.add(1)
            return row
        return spark.createDataFrame(table.rdd.map(met), table.schema)

    apply_loads(spark, *map(counted, history, seen), YEARS, scratch)
    assert logged(spark, scratch) == LOG
    assert [n.value // table.count() for n, table in zip(seen, history)] == [2, 2]


def test_a_person_in_two_crashes_counts_once_in_each_total(spark):
    day = lambda month: datetime(2021, month, 5).date()
    crash = spark.createDataFrame([(1, day(1), 1, "100"), (2, day(2), 1, "101"), (3, day(7), 9, None)], "crash_pk long, crash_date date, parish_code int, crash_severity_code string")
    person = spark.createDataFrame([(5, 1, 8, "100"), (5, 2, 8, "100"), (5, 2, 8, "100"), (6, 3, None, "102"), (7, 99, 1, "100")], "person_pk long, crash_sk long, vehicle_sk long, injury_status_code string")
    parish = spark.createDataFrame([(1, "Alpha")], "parish_code int, parish_description string")
    got = {(r.level, r.period, r.crash_type): (r.crashes, r.killed, r.injured, r.vehicles) for r in casualty_cube(crash, person, parish).collect()}
    assert got["parish", "2021-01", "Fatal"] == got["state", "2021-02", "Injury"] == (1, 1, 0, 1)
    assert got["parish", "2021-Q1", "All"] == got["parish", "all", "All"] == (2, 1, 0, 1)
    assert got["state", "2021", "All"] == (3, 1, 1, 1) and got["state", "2021-Q3", "Other"] == (1, 0, 1, 0)
    assert ("parish", "2021-07", "All") not in got and len(got) == len({k for k in got})


def test_cube_of_rows_with_missing_values(spark):
    day = datetime(2021, 1, 5).date()
    crash = spark.createDataFrame([(1, day, None, "100"), (2, None, 1, "104")], "crash_pk long, crash_date date, parish_code int, crash_severity_code string")
    rows = [(5, 1, None, "100"), (None, 1, 8, "100"), (None, 1, None, "101"), (6, 1, 8, None), (7, None, 9, "100"), (5, 2, 8, "100")]
    person = spark.createDataFrame(rows, "person_pk long, crash_sk long, vehicle_sk long, injury_status_code string")
    parish = spark.createDataFrame([(1, "Alpha")], "parish_code int, parish_description string")
    cube = casualty_cube(crash, person, parish)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    got = {(r.level, r.period, r.crash_type): (r.crashes, r.killed, r.injured, r.vehicles) for r in cube.collect()}
    assert got["state", "2021-01", "Fatal"] == got["state", "2021-Q1", "All"] == got["parish", "all", "PDO"] == got["state", None, "PDO"] == (1, 1, 0, 1)
    assert got["state", "all", "All"] == (2, 1, 0, 1) and ("parish", "2021", "All") not in got
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bid#", plan)) == 1  # persons and vehicles are shuffled by their id once
    assert "SortMergeJoin [crash_sk" in plan

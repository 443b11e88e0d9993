"""Stored sketches against exact distinct counts."""

from datetime import date

from pyspark.sql import functions as F

from roadmetrics import jobs
from roadmetrics.functions import expr as X
from roadmetrics.plans import sketches as SK
from roadmetrics.sources.warehouse import read_raw


def _tables(spark):
    crash = spark.createDataFrame(
        [(1, date(2020, 1, 31), 1), (2, date(2020, 2, 1), 1), (3, date(2020, 3, 9), 2), (4, date(2020, 3, 9), -1), (5, None, 1)],
        "crash_pk long, crash_date date, parish_code int")
    person = spark.createDataFrame(
        [(1, 10, 100, X.KILLED), (2, 10, 100, X.KILLED), (2, 11, 101, None), (3, 12, 100, X.INJURED[0]), (3, 12, 100, X.INJURED[0]),
         (4, 13, None, None), (5, 14, 105, X.KILLED), (9, 15, 106, X.KILLED)],
        "crash_sk long, person_pk long, vehicle_sk long, injury_status_code string")
    parish = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "parish_code int, parish_description string")
    return crash, person, parish


def test_runs_of_months_count_nobody_twice(spark):
    crash, person, parish = _tables(spark)
    stored = SK.monthly_sketches(crash, person)
    rows = SK.rolling_estimates(stored.unionByName(stored), parish, months=2).collect()
    got = {(r.parish_name, r.last_month.month): (r.vehicles, r.casualties) for r in rows}
    assert got == {(None, 2): (2, 1), (None, 3): (2, 2), ("Alpha", 2): (2, 1), ("Alpha", 3): (2, 1), ("Beta", 3): (1, 1)}
    assert {r.level for r in rows if r.parish_name is None} == {SK.STATE}
    assert SK.rolling_estimates(SK.monthly_sketches(crash.limit(0), person), parish).collect() == []


def test_any_period_is_near_the_exact_count(spark, sf001):
    crash, person = read_raw(spark, sf001, "fact_crash"), read_raw(spark, sf001, "fact_person")
    first, last = date(2020, 5, 1), date(2022, 10, 31)
    found = {r.parish_code: r for r in SK.period_estimates(SK.monthly_sketches(crash, person), first, last).collect()}
    joined = person.drop("parish_code").join(crash.where(F.col("crash_date").between(first, last)).select(F.col("crash_pk").alias("crash_sk"), "parish_code"), "crash_sk")
    hurt = F.when(F.col("injury_status_code").isin(X.KILLED, *X.INJURED), F.col("person_pk"))
    exact = joined.groupBy("parish_code").agg(F.count_distinct("vehicle_sk").alias("vehicles"), F.count_distinct(hurt).alias("casualties")).collect()
    assert len(exact) == len(found) > 10
    for row in exact:
        for name in SK.MEASURES:
            assert abs(found[row.parish_code][name] - row[name]) <= 0.05 * row[name]


def test_job_covers_the_state_and_its_parishes(spark, sf0001):
    levels = {r.level for r in jobs.rolling_year_counts(spark, sf0001).select("level").distinct().collect()}
    assert levels == {SK.STATE, SK.PARISH}

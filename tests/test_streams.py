"""Streams run, stop and resume on a growing folder, and their final results
equal the batch computation over the whole table."""

import pytest
from pyspark.sql import functions as F

from roadmetrics.plans import quality as Q
from roadmetrics.sources.warehouse import read_raw
from roadmetrics.streaming import streams as S


def _split(df, col, cut):
    return df.filter(F.col(col) < cut), df.filter(F.col(col) >= cut)


@pytest.fixture
def growing(spark, sf0001, scratch):
    """A source folder that first holds crashes loaded before 2022 and persons
    of crashes before 2021, and later receives the rest."""
    src = f"{scratch}/src"
    crash = read_raw(spark, sf0001, "fact_crash")
    person = read_raw(spark, sf0001, "fact_person")
    arrest = read_raw(spark, sf0001, "fact_dwi_arrest")
    early_c, late_c = _split(crash, "etl_load_ts", "2022-01-01")
    early_p, late_p = _split(person, "crash_year", 2021)
    early_a, late_a = _split(arrest, "arrest_year", 2021)

    def add(part):
        for name, df in (("fact_crash", early_c if part == 1 else late_c),
                         ("fact_person", early_p if part == 1 else late_p),
                         ("fact_dwi_arrest", early_a if part == 1 else late_a)):
            df.write.mode("append").parquet(f"{src}/{name}.parquet")

    return src, add, crash, person, arrest


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_crash_counts_resume_and_update_old_years(spark, growing, scratch):
    src, add, crash, _, _ = growing
    out = f"{scratch}/counts"
    add(1)
    S.run_crash_counts(spark, src, out)
    add(2)
    result = S.run_crash_counts(spark, src, out)
    _same(result, S.crash_counts(crash))


def test_deaths_by_parish_resume(spark, growing, scratch):
    src, add, crash, person, _ = growing
    out = f"{scratch}/deaths"
    add(1)
    S.run_deaths_by_parish(spark, src, out, crash)
    add(2)
    _same(S.run_deaths_by_parish(spark, src, out, crash), S.deaths_by_parish(person, crash))


def test_arrest_dedupe_keeps_each_key_once_across_restarts(spark, growing, scratch):
    src, add, _, _, arrest = growing
    out = f"{scratch}/arrests"
    add(1)
    S.run_arrest_dedupe(spark, src, out)
    add(2)
    result = S.run_arrest_dedupe(spark, src, out)
    assert result.count() == arrest.select("arrest_pk").distinct().count()
    _same(result, arrest.dropDuplicates(["arrest_pk"]))


def test_late_alerts_once_each(spark, growing, scratch):
    src, add, crash, _, _ = growing
    out = f"{scratch}/alerts"
    add(1)
    S.run_late_crash_alerts(spark, src, out)
    add(2)
    _same(S.run_late_crash_alerts(spark, src, out), Q.late_loads(crash, 180))


def test_daily_loads_match_batch_counts(spark, growing, scratch):
    src, add, crash, _, _ = growing
    add(1)
    add(2)
    result = S.run_daily_loads(spark, src, f"{scratch}/daily")
    from roadmetrics.functions import expr as X

    day = F.date_from_unix_date(F.floor(F.unix_micros("etl_load_ts") / F.lit(86_400_000_000)).cast("int"))
    want = crash.groupBy(day.alias("load_date"), X.crash_class("crash_severity_code", other="Other").alias("crash_type")).agg(
        F.count(F.lit(1)).alias("crashes")
    )
    _same(result, want)


def test_daily_loads_in_key_order_lose_no_row_and_resume(spark, sf0001, scratch):
    from roadmetrics import jobs

    crash = read_raw(spark, sf0001, "fact_crash")
    source = f"{scratch}/source"
    parts = crash.selectExpr("ntile(4) over (order by crash_pk) as part", "*").cache()
    for part in range(1, 5):  # by crash key, so load times are out of order; one run for each file
        parts.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(f"{source}/fact_crash.parquet")
        result = jobs.stream_daily_loads(spark, source)
    want = S.daily_loads(crash)
    _same(result, want)
    from roadmetrics.session import job_dir

    days = S.DailyLog(job_dir(spark, "stream_daily_loads", source)).closed_days(spark)
    assert days.count() == want.select("load_date").distinct().count()
    assert days.where("closed").count() > 0


def test_update_log_reads_committed_attempts_only(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])
    log = S.UpdateLog(f"{scratch}/log")
    assert log.read(spark, ["key"], schema).count() == 0
    log(spark.createDataFrame([(1, 5), (2, 7), (3, None)], schema), 0)
    log(spark.createDataFrame([(1, 6)], schema), 1)
    # Batch 1 replayed after a failure: a second committed attempt with the same rows.
    log(spark.createDataFrame([(1, 6)], schema), 1)
    # Batch 2 wrote its rows but stopped before its commit record.
    spark.createDataFrame([(2, 99)], schema).write.parquet(f"{log.out}/batches/batch_id=2/attempt=0badc0de")
    got = sorted(tuple(r) for r in log.read(spark, ["key"], schema).collect())
    assert got == [(1, 6), (2, 7), (3, None)]

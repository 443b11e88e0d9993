"""Steps over all persons bound what one task shuffles, and so what it holds in memory."""

import pytest

from roadmetrics import jobs
from roadmetrics.session import SCAN_BYTES, TASK_BYTES, in_small_tasks

SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def asked(spark):
    before = spark.conf.get(SETTING)
    yield lambda size: spark.conf.set(SETTING, size)
    spark.conf.set(SETTING, before)


@pytest.mark.parametrize("name", [
    "warehouse_release",
    "casualty_cube",
    "section_costs",
    "alcohol_crash_costs",
    "report_backfill_windows",
])
def test_jobs_over_persons_run_in_small_tasks(spark, sf0001, asked, name):
    asked("64MB")
    getattr(jobs, name)(spark, sf0001)
    assert spark.conf.get(SETTING) == str(TASK_BYTES)


@pytest.mark.parametrize("size, kept", [("8m", True), ("1048576b", True), ("16mb", True), ("4096", True), ("17m", False), ("1g", False)])
def test_a_session_keeps_smaller_tasks(spark, asked, size, kept):
    asked(size)
    in_small_tasks(spark.range(1))
    assert spark.conf.get(SETTING) == (size if kept else str(TASK_BYTES))


def test_table_files_are_read_in_small_tasks(spark, sf0001):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "128MB")
        jobs.report_backfill_windows(spark, sf0001)
        assert spark.conf.get(setting) == str(SCAN_BYTES)
        spark.conf.set(setting, "1m")
        in_small_tasks(spark.range(1))
        assert spark.conf.get(setting) == "1m"
    finally:
        spark.conf.set(setting, before)

"""Parish counts that follow the loads, with a log of every count that changed.

A crash can arrive again, corrected, or be withdrawn. Each version of it holds from
its load until the next one, and adds one to a count when it begins and takes one
off when it ends. A person does so for each version of the crash, from the later of
both loads on. The sums of these signed changes are all that a load does to the
counts, so loads are applied without a look at older counts' records.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X

_KEYS = ["year", "parish_code", "measure"]
_STEPS = "number bigint, through date, folder string"
_COUNTS = "load_month date, year int, parish_code int, measure string, count bigint"
_LOG = "load_month date, year int, parish_code int, measure string, old_count bigint, new_count bigint"


def load_date(moment: str = "etl_load_ts"):
    """First day of the UTC month of a load time."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(F.col(moment)) / F.lit(86_400_000_000)).cast("int")), "month")


def signed_changes(versions: DataFrame, person: DataFrame, years: Sequence[int]) -> DataFrame:
    """What each load adds to the counts per year, parish code and measure.

    ``versions`` has crash_pk, crash_year, parish_code, crash_severity_code,
    etl_load_ts and ``withdrawn``; ``person`` is the raw person table. Crashes and
    casualties are classed as in the parish measures. Of the versions that one load
    brings, the last counts.
    """
    first, last = years
    order = Window.partitionBy("crash_pk").orderBy("etl_load_ts", "withdrawn", "parish_code", "crash_severity_code")
    held = versions.withColumn("begin", load_date()).withColumn("end", F.lead("begin").over(order))
    held = held.where("not withdrawn and (end is null or begin < end)").select(
        F.col("crash_pk").alias("crash_sk"), "crash_year", "parish_code", "begin", "end", X.crash_class("crash_severity_code").alias("class"))

    status = F.col("injury_status_code")
    measure = F.when(status == X.KILLED, F.lit("deaths")).when(status.isin(*X.INJURED), F.lit("injuries"))
    hurt = person.where(F.col("crash_year").between(first, last) & measure.isNotNull()).groupBy(
        "crash_sk", F.col("crash_year").alias("year"), measure.alias("measure"), load_date().alias("came")).count()
    hurt = hurt.withColumn("place", F.row_number().over(Window.partitionBy("crash_sk").orderBy("year", "measure", "came")))

    # Each version meets all persons of its crash, and is counted itself with the first of them or without any.
    joined = held.join(hurt, "crash_sk", "left")
    unknown = F.coalesce(F.col("parish_code") == -1, F.lit(True))
    counted = F.col("crash_year").between(first, last) & ~((F.col("class") == "PDO") & unknown) & F.coalesce(F.col("place") == 1, F.lit(True))
    begin = F.greatest("begin", "came")
    spans = joined.select("parish_code", "end", F.inline(F.array(
        F.struct(F.col("crash_year").alias("year"), F.when(counted, F.lower(F.concat("class", F.lit("_crashes")))).alias("measure"), "begin", F.lit(1).cast("bigint").alias("count")),
        F.struct("year", F.when(F.col("end").isNull() | (begin < F.col("end")), F.col("measure")).alias("measure"), begin.alias("begin"), "count"))))
    spans = spans.where("measure is not null").groupBy(*_KEYS, "begin", "end").agg(F.sum("count").alias("count"))
    signed = spans.select(*_KEYS, F.inline(F.array(
        F.struct(F.col("begin").alias("load_month"), F.col("count").alias("change")), F.struct(F.col("end").alias("load_month"), (-F.col("count")).alias("change")))))
    return signed.where("load_month is not null").groupBy("load_month", *_KEYS).agg(F.sum("change").alias("change")).where("change <> 0")


def apply_loads(spark: SparkSession, versions: DataFrame, person: DataFrame, years: Sequence[int], target: str) -> None:
    """Apply all loads after the last one applied to the counts and the log under ``target``.

    Both are written to a folder of their own before one record adds them, so a
    stop loses nothing, and a load that was applied before changes neither. The
    counts are carried on from the small log, so changes are worked out once.
    """
    steps = applied_steps(spark, target)
    done = steps[-1] if steps else None
    changes = signed_changes(versions, person, years)
    newest = versions.select(load_date().alias("m")).unionByName(person.select(load_date().alias("m"))).agg(F.max("m"), F.min("m")).first()
    through, begin = newest[0], newest[1]
    if through is None or done and through <= done["through"]:
        return
    if done:
        changes = changes.where(F.col("load_month") > F.lit(done["through"]))
        before = spark.read.schema(_COUNTS).parquet(f"{done['folder']}/counts").where(F.col("load_month") == F.lit(done["through"]))
        changes = changes.unionByName(before.withColumnRenamed("count", "change"))
    order = Window.partitionBy(*_KEYS).orderBy("load_month")  # at most one row for each load
    counted = changes.withColumn("new_count", F.sum("change").over(order))

    folder = f"{target}/step/{uuid.uuid4().hex}"
    new = F.col("load_month") > F.lit(done["through"]) if done else F.lit(True)
    counted.where(new).select("load_month", *_KEYS, (F.col("new_count") - F.col("change")).alias("old_count"), "new_count").write.parquet(f"{folder}/log")

    counts = spark.read.schema(_LOG).parquet(f"{folder}/log").select("load_month", *_KEYS, F.col("new_count").alias("count"))
    if done:
        counts = counts.unionByName(before)
    until = F.coalesce(F.add_months(F.lead("load_month").over(order), -1), F.lit(through))
    every = counts.withColumn("until", until).select(F.explode(F.sequence("load_month", "until", F.expr("interval 1 month"))).alias("load_month"), *_KEYS, "count")
    every.where(new & (F.col("count") != 0)).write.parquet(f"{folder}/counts")
    record = spark.createDataFrame([(len(steps), through, folder)], _STEPS)
    record.coalesce(1).write.mode("append").parquet(f"{target}/steps")


def applied_steps(spark: SparkSession, target: str) -> list:
    """Records of the steps applied so far, in order."""
    try:
        return spark.read.schema(_STEPS).parquet(f"{target}/steps").orderBy("number").collect()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def change_log(spark: SparkSession, target: str) -> DataFrame:
    """Every count that a load changed, with its value before and after."""
    return _all_steps(spark, target, "log", _LOG)


def counts_after_loads(spark: SparkSession, target: str) -> DataFrame:
    """The counts after each load, without those that are 0."""
    return _all_steps(spark, target, "counts", _COUNTS)


def _all_steps(spark: SparkSession, target: str, table: str, schema: str) -> DataFrame:
    folders = [f"{step['folder']}/{table}" for step in applied_steps(spark, target)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

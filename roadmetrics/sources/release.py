"""Publishing crashes, persons and arrests together, as one release.

A release is a folder of its own. It holds the published rows of the three
tables, unchanged, and for each table the rejected rows with the first reason
that applies. Nothing points to the folder until all of it is written and its
rows add up to the input's. Then one record makes it current. So a stop at any
step leaves the previous release as it was, and readers never see a mixture.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmetrics.session import in_small_tasks
from roadmetrics.sources.loads import DataCheckError, quarantine_reason
from roadmetrics.sources.warehouse import RAW_SCHEMAS

PUBLISHED, REJECTED = "published", "rejected"
_ADDED = {"reason": T.StringType(), "copies": T.LongType(), "state": T.StringType()}
_RECORDS = "number bigint, folder string"


def current_release(spark: SparkSession, target: str) -> str | None:
    """Folder of the release that readers of ``target`` use, None before the first."""
    records = _records(spark, target)
    latest = records.agg(F.max(F.struct("number", "folder"))).first()[0] if records else None
    return latest["folder"] if latest else None


def _records(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(_RECORDS).parquet(f"{target}/releases")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def release_table(spark: SparkSession, folder: str, table: str, rejected: bool = False) -> DataFrame:
    """One table of a release: its published rows, or the rejected ones with reason and number of copies."""
    raw = RAW_SCHEMAS[table].fieldNames()
    schema = T.StructType([*RAW_SCHEMAS[table].fields, *(T.StructField(name, kind) for name, kind in _ADDED.items())])
    rows = spark.read.schema(schema).parquet(f"{folder}/{table}")  # a folder for each state, of which one is read
    return rows.where(F.col("state") == REJECTED).drop("state") if rejected else rows.where(F.col("state") == PUBLISHED).select(*raw)


def publish_release(spark: SparkSession, crash: DataFrame, person: DataFrame, arrest: DataFrame, parish: DataFrame, target: str) -> str:
    """Check the raw tables, write a release under ``target`` and make it current; returns its folder.

    Crashes are rejected for the reasons of the crash quarantine. Persons: all but
    one of equal rows ('repeat'), those whose crash isn't there ('orphan') or was
    rejected ('rejected crash'). Arrests: all but one row of a key ('repeat').
    Rejected copies are stored once, with their number in ``copies``. A release
    whose rows don't add up to the input fails and stays unpublished.
    """
    folder = f"{target}/release/{uuid.uuid4().hex}"
    tables = {"fact_crash": crash, "fact_person": person, "fact_dwi_arrest": arrest}

    checked = quarantine_reason(crash, parish).withColumn("copies", F.lit(1).cast("long"))
    _write(checked, folder, "fact_crash")

    # The crash table just written decides, so persons and crashes of a release always agree.
    crashes = release_table(spark, folder, "fact_crash").select(F.col("crash_pk").alias("_crash"), F.lit(True).alias("_kept")).unionByName(
        release_table(spark, folder, "fact_crash", rejected=True).select(F.col("crash_pk").alias("_crash"), F.lit(False).alias("_kept")))
    alone = in_small_tasks(person).repartition("crash_sk").groupBy(*person.columns).agg(F.count("*").alias("copies"))
    linked = alone.join(crashes, F.col("crash_sk") == F.col("_crash"), "left")
    reason = F.when(F.col("_kept").isNull(), F.lit("orphan")).when(~F.col("_kept"), F.lit("rejected crash"))
    _write(_one_of_each(linked.withColumn("reason", reason)), folder, "fact_person")

    others = [c for c in arrest.columns if c != "arrest_pk"]
    alone = arrest.groupBy("arrest_pk").agg(F.max(F.struct(*others)).alias("row"), F.count("*").alias("copies"))
    _write(_one_of_each(alone.select("arrest_pk", "row.*", "copies", F.lit(None).cast("string").alias("reason"))), folder, "fact_dwi_arrest")

    found = {r["table_name"]: r["n"] for r in release_counts(spark, folder).groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for name, table in tables.items():
        if found.get(name, 0) != (given := table.count()):
            raise DataCheckError(f"{name}: {given} rows came in, {found.get(name, 0)} are accounted for")
    records = _records(spark, target)
    number = (records.agg(F.max("number")).first()[0] or 0) + 1 if records else 1
    spark.createDataFrame([(number, folder)], _RECORDS).coalesce(1).write.mode("append").parquet(f"{target}/releases")
    return folder


def _one_of_each(rows: DataFrame) -> DataFrame:
    """Splits rows with ``copies`` into one row, with its own reason if it has one, and the other copies as 'repeat'."""
    own = F.struct("reason", F.lit(1).cast("long").alias("copies"))
    more = F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("copies"))
    parts = F.filter(F.array(own, more), lambda part: part["copies"] > 0)
    return rows.withColumn("part", F.explode(parts)).withColumns({"reason": F.col("part.reason"), "copies": F.col("part.copies")}).drop("part")


def _write(rows: DataFrame, folder: str, table: str) -> None:
    state = F.when(F.col("reason").isNull(), F.lit(PUBLISHED)).otherwise(F.lit(REJECTED))
    rows.select(*RAW_SCHEMAS[table].fieldNames(), "reason", "copies", state.alias("state")).write.partitionBy("state").parquet(f"{folder}/{table}")


def release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table of a release by reason, 'published' included."""
    parts = []
    for table in ("fact_crash", "fact_person", "fact_dwi_arrest"):
        parts.append(release_table(spark, folder, table).agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), F.lit(PUBLISHED).alias("reason"), "rows"))
        parts.append(release_table(spark, folder, table, rejected=True).groupBy(F.lit(table).alias("table_name"), "reason").agg(F.sum("copies").alias("rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where("rows > 0")

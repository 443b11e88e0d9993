"""Loading the warehouse: conformed tables, checked dimensions, de-duplicated
facts, a quarantine split and an incremental, restartable crash merge.

Writers take the output folder as an argument. Checks on the two small
dimensions (roster, unit costs) run before anything is written, so a failed
check leaves no output.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmetrics.functions import expr as X
from roadmetrics.sources.warehouse import CONFORMED, RAW_SCHEMAS, conform

# Conformed table -> the column its files are partitioned by.
PARTITION_COLUMN = {"crash": "crash_year", "person": "person_year", "dwi_arrest": "year"}


class DataCheckError(ValueError):
    """Input that breaks a documented rule of the warehouse."""


def conformed_schema(name: str) -> T.StructType:
    """Schema of a conformed table (names of ``CONFORMED``, raw types)."""
    raw_table, mapping = CONFORMED[name]
    raw = {f.name: f for f in RAW_SCHEMAS[raw_table].fields}
    return T.StructType([T.StructField(dst, raw[src].dataType) for dst, src in mapping.items()])


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Writes ``df`` as Parquet to a new folder, optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table written by ``write_table`` back with its declared schema,
    columns in schema order (partition columns are typed by the schema)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_conformed(raw: DataFrame, name: str, path: str) -> None:
    """Projects a raw table onto its conformed columns and writes it,
    partitioned by year where the table has a year partition."""
    write_table(conform(raw, name), path, PARTITION_COLUMN.get(name))


def check_roster(parish_raw: DataFrame) -> None:
    """Fails when roster codes and names are not one-to-one or not filled.

    The roster is one row per parish, so the check is a tiny aggregate; only
    the first few offending keys reach the driver."""
    code, name = F.col("parish_code"), F.col("parish_description")
    nulls = parish_raw.filter(code.isNull() | name.isNull()).limit(5).collect()
    if nulls:
        raise DataCheckError(f"roster rows without a code or name: {[tuple(r) for r in nulls]}")
    twice_code = parish_raw.groupBy(code).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(5).collect()
    if twice_code:
        raise DataCheckError(f"roster codes given more than once: {[r[0] for r in twice_code]}")
    twice_name = (
        parish_raw.groupBy(name).agg(F.count_distinct(code).alias("n")).filter("n > 1").limit(5).collect()
    )
    if twice_name:
        raise DataCheckError(f"roster names used by more than one code: {[r[0] for r in twice_name]}")


def check_unit_costs(cost_raw: DataFrame) -> None:
    """Fails when a unit-cost year is NULL or given more than once, naming it."""
    year = F.col("report_year")
    if cost_raw.filter(year.isNull()).limit(1).collect():
        raise DataCheckError("unit cost table has a row with no year")
    twice = cost_raw.groupBy(year).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(5).collect()
    if twice:
        years = ", ".join(f"{r[0]} ({r[1]} rows)" for r in twice)
        raise DataCheckError(f"unit cost years given more than once: {years}")


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows with one key are exact copies.

    Aggregates map-side first, so each key's copies are merged before the
    shuffle."""
    return df.dropDuplicates([key])


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULLs compare equal)."""
    return df.distinct()


def assign_parishes(records: DataFrame, parish_raw: DataFrame, code: str | None = None) -> DataFrame:
    """Adds the roster parish of each record: assigned_code, assigned_name and
    ``matched_by``.

    A roster code in the column ``code`` decides ('code'); otherwise the typed
    name in ``parish`` does ('name') if it equals the name of exactly one roster
    code, ignoring case and white space at both ends. Other records stay, with
    'none' and no parish."""
    def plain(name: str):
        return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))

    roster = parish_raw.select(
        F.col("parish_code").alias("_code"), F.col("parish_description").alias("_name")
    ).distinct()
    names = roster.groupBy(plain("_name").alias("_plain")).agg(
        F.count_distinct("_code").alias("_codes"), F.min("_code").alias("_named_code"), F.min("_name").alias("_named")
    ).filter(F.col("_codes") == 1)
    by_code = F.col(code) if code else F.lit(None).cast("int")
    out = records.withColumns({"_by_code": by_code, "_typed": plain("parish")})
    out = out.join(roster, F.col("_by_code") == F.col("_code"), "left").join(names, F.col("_typed") == F.col("_plain"), "left")
    known = F.col("_code").isNotNull()
    return out.select(
        *[records[c] for c in records.columns],
        F.when(known, F.col("_code")).otherwise(F.col("_named_code")).alias("assigned_code"),
        F.when(known, F.col("_name")).otherwise(F.col("_named")).alias("assigned_name"),
        F.when(known, F.lit("code")).when(F.col("_named_code").isNotNull(), F.lit("name")).otherwise(F.lit("none"))
        .alias("matched_by"),
    )


QUARANTINE_RULES = ("severity", "parish", "cmv", "year")


def quarantine_reason(crash_raw: DataFrame, parish_raw: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a crash breaks, NULL for clean crashes.

    Rules in order: 'severity' (code not 100-104), 'parish' (code NULL, or
    neither -1 nor a roster code), 'cmv' (CMV code set but not 100-104),
    'year' (crash_year differs from the year of crash_date)."""
    roster = parish_raw.select(F.col("parish_code").alias("_roster_code")).distinct()
    c = crash_raw.join(roster, crash_raw["parish_code"] == roster["_roster_code"], "left")
    sev_ok = F.coalesce(F.col("crash_severity_code").isin(*X.SEVERITY_CODES), F.lit(False))
    parish_ok = F.col("parish_code").isNotNull() & (
        (F.col("parish_code") == -1) | F.col("_roster_code").isNotNull()
    )
    cmv_ok = F.col("crash_severity_cmv_code").isNull() | F.col("crash_severity_cmv_code").isin(*X.SEVERITY_CODES)
    year_ok = F.coalesce(F.col("crash_year") == F.year("crash_date"), F.lit(False))
    reason = (
        F.when(~sev_ok, F.lit("severity"))
        .when(~parish_ok, F.lit("parish"))
        .when(~cmv_ok, F.lit("cmv"))
        .when(~year_ok, F.lit("year"))
    )
    return c.withColumn("reason", reason).drop("_roster_code")


def split_quarantine(crash_raw: DataFrame, parish_raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes clean crashes to the conformed crash table and failing crashes,
    with their reason and raw columns, to a quarantine table."""
    flagged = quarantine_reason(crash_raw, parish_raw)
    write_conformed(flagged.filter(F.col("reason").isNull()).drop("reason"), "crash", clean_path)
    write_table(flagged.filter(F.col("reason").isNotNull()), quarantine_path)


# ---------------------------------------------------------------- incremental crash merge


def load_month(ts_col: str = "etl_load_ts"):
    """UTC calendar month 'yyyy-MM' of a load timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def _try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        _ = df.schema
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


KEYS_PER_PART = 1_000_000
"""Width of the ranges of crash keys in which a merged table is stored."""

PROGRESS_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("batches", T.ArrayType(T.StringType())),
    T.StructField("folder", T.StringType()),
    T.StructField("width", T.LongType()),
    T.StructField("parts", T.ArrayType(T.LongType())),
])


def merge_steps(spark: SparkSession, target: str) -> list[Row]:
    """The recorded steps of a merged table in order: the load months each
    applied, and the folder, width and numbers of the key ranges it wrote."""
    progress = _try_read(spark, f"{target}/_steps", PROGRESS_SCHEMA)
    return sorted(progress.collect(), key=lambda r: r["step"]) if progress is not None else []


def read_merged(spark: SparkSession, steps: Sequence[Row], schema: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
    """The merged table after ``steps``, or only some of its key ranges: each
    range comes from the last step that wrote it."""
    latest = {part: f"{s['folder']}/key_range={part}" for s in steps for part in s["parts"]}
    paths = [path for part, path in latest.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``; ties go to
    the greatest row over all columns, so reruns pick the same row.

    A plain aggregate of ``max(struct(order, row))``: partial aggregation
    keeps only one candidate per key per task before the shuffle."""
    others = [c for c in df.columns if c not in (key, order_col)]
    best = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])).alias("_best")
    agg = df.groupBy(key).agg(best)
    return agg.select(key, *[F.col(f"_best.{c}").alias(c) for c in others], F.col("_best._o").alias(order_col)).select(
        *df.columns
    )


def merge_crash_batches(
    spark: SparkSession, crash_raw: DataFrame, target: str, months_per_step: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> DataFrame:
    """Upserts crash rows into the crash table at ``target``, one load month
    after another, and returns the current table.

    Batches are the UTC calendar months of ``etl_load_ts``; a newer load time
    wins for each ``crash_pk``. The table is stored in ranges of
    ``keys_per_part`` keys (a table keeps the width it began with). A step
    reads and rewrites only the ranges in which its months change a row, so
    its cost follows the load as far as new crashes have neighbouring keys.

    Every attempt writes its own folder, and one record in ``_steps`` then makes
    its ranges current: nothing is overwritten or deleted, and a stop before
    the record leaves the old table. A rerun repeats the step; as the merge
    keeps the latest row per key, applying a month again changes nothing.
    Several months in one step give the same table as one by one;
    ``months_per_step`` bounds the step (default: all pending). A later run
    starts with the last month applied, as that may have got more rows since;
    if it has not and no month follows, nothing is written.
    """
    steps = merge_steps(spark, target)
    done = {m for s in steps for m in s["batches"]}
    width = steps[-1]["width"] if steps else keys_per_part
    schema, key_range = crash_raw.schema, F.expr(f"coalesce(crash_pk div {width}, -1)")
    if done:  # bounds on the stored column reach the scan
        crash_raw = crash_raw.filter(F.col("etl_load_ts") >= F.lit(datetime.fromisoformat(f"{max(done)}-01T00:00:00+00:00")))
    with_month = crash_raw.withColumn("_month", load_month())
    # The distinct load months: one value per calendar month, a bounded list.
    pending = sorted(r[0] for r in with_month.select("_month").distinct().collect() if r[0] is not None)
    size = months_per_step or len(pending) or 1
    for i in range(0, len(pending), size):
        months = pending[i:i + size]
        batch = latest_per_key(with_month.filter(F.col("_month").isin(*months)).drop("_month"), "crash_pk", "etl_load_ts")

        def ranges(rows: DataFrame) -> list[int]:
            return sorted(r[0] for r in rows.select(key_range).distinct().collect())

        touched = ranges(batch)
        if steps:
            touched = ranges(batch.exceptAll(read_merged(spark, steps, schema, touched)))
        if not touched and done.issuperset(months):
            continue
        folder = f"{target}/parts/attempt={uuid.uuid4().hex}"
        if touched:
            rows = read_merged(spark, steps, schema, touched).unionByName(batch.filter(key_range.isin(*touched)))
            merged = latest_per_key(rows, "crash_pk", "etl_load_ts").withColumn("key_range", key_range)
            # Keys are unique by now, so a range is a file of at most ``width`` rows.
            write_table(merged.repartition("key_range"), folder, "key_range")
        record = spark.createDataFrame([(len(steps), months, folder, width, touched)], PROGRESS_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{target}/_steps")
        steps.append(record.first())
        done.update(months)
    if not steps:
        raise DataCheckError("no crash rows to load")
    return read_merged(spark, steps, schema)

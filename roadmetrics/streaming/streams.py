"""Structured Streaming jobs over the warehouse tables as they arrive.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder and can be stopped and started again: offsets, state and
output commits are in the checkpoint, so rows are neither lost nor counted
twice.

Two kinds of sink are used:

* append-only outputs (alerts, de-duplicated records) go to Spark's Parquet
  file sink, whose metadata log makes each micro-batch visible exactly once;
* running aggregates are emitted in update mode. Every micro-batch writes its
  changed rows to a folder of its own and then appends a record to a commit
  log; readers take, per key, the row of the latest committed batch. No file
  is ever overwritten, and a batch replayed after a failure writes the same
  rows again, so the result does not change.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmetrics.functions import expr as X
from roadmetrics.plans.quality import late_loads
from roadmetrics.sources.warehouse import RAW_SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream with its declared schema.

    The path is a glob on the table name, so the table may be one file or a
    folder that keeps receiving files. Streams on it keep their state in
    RocksDB, as state may grow with the data."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source.rstrip('/')}/{table}.parquet*")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB, off the JVM heap, so state that grows
    with the number of keys (de-duplication) does not exhaust executor memory.
    Must be set before a query's first run; the checkpoint remembers it."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
])


class UpdateLog:
    """Sink for update-mode aggregates: one write-once folder per micro-batch
    attempt plus an append-only commit log."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{self.out}/batches/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)
        record = spark.createDataFrame([(int(batch_id), path)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.out}/_commits")

    def read(self, spark: SparkSession, keys: Sequence[str], schema: T.StructType) -> DataFrame:
        """The current result: per key, the row from the latest committed batch.

        One scan reads every batch folder (batch and attempt come from the
        folder names) and a semi join to the commit log keeps one committed
        attempt per batch, so neither the plan nor the driver grows with the
        number of micro-batches."""
        try:
            commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.out}/_commits")
            stored = T.StructType([
                *schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
            ])
            rows = spark.read.schema(stored).option("basePath", f"{self.out}/batches").parquet(f"{self.out}/batches")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            # No micro-batch has committed yet.
            return spark.createDataFrame([], schema)
        committed = commits.groupBy("batch_id").agg(
            F.regexp_extract(F.min("path"), r"attempt=([0-9a-f]+)$", 1).alias("attempt")
        )
        rows = rows.join(committed, ["batch_id", "attempt"], "left_semi")
        values = [c for c in schema.fieldNames() if c not in keys]
        best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_best")
        latest = rows.groupBy(*keys).agg(best)
        return latest.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


CRASH_COUNTS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("crash_type", T.StringType()),
    T.StructField("crashes", T.LongType()),
    T.StructField("alcohol_crashes", T.LongType()),
])


def crash_counts(crashes: DataFrame) -> DataFrame:
    """Running crashes and alcohol-flagged crashes per crash year and class.

    No watermark: a row that arrives years late still updates its year."""
    c = crashes.withColumn("crash_type", X.crash_class("crash_severity_code")).filter(
        F.col("crash_type").isNotNull()
    )
    return c.groupBy(F.col("crash_year").alias("year"), "crash_type").agg(
        F.count(F.lit(1)).alias("crashes"),
        X.count_where(F.col("predicted_alcohol")).alias("alcohol_crashes"),
    )


def run_crash_counts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the running crash counts until the input is caught up; returns the current counts."""
    sink = UpdateLog(out)
    stream = crash_counts(table_stream(spark, source, "fact_crash", max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return sink.read(spark, ["year", "crash_type"], CRASH_COUNTS_SCHEMA)


DEATHS_BY_CRASH_SCHEMA = T.StructType([
    T.StructField("crash_sk", T.LongType()),
    T.StructField("deaths", T.LongType()),
])


def deaths_by_crash(persons: DataFrame) -> DataFrame:
    """Running deaths per crash key: killed person rows, repeats counting."""
    killed = persons.filter(F.col("injury_status_code") == X.KILLED)
    return killed.groupBy("crash_sk").agg(F.count(F.lit(1)).alias("deaths"))


def deaths_per_parish(per_crash: DataFrame, crash_raw: DataFrame) -> DataFrame:
    """Deaths per crash year and crash parish code from deaths per crash;
    crash keys without a crash are ignored, a NULL code is its own group."""
    crashes = crash_raw.select(F.col("crash_pk").alias("crash_sk"), "crash_year", "parish_code")
    return per_crash.join(crashes, "crash_sk", "inner").groupBy(
        F.col("crash_year").alias("year"), "parish_code"
    ).agg(F.sum("deaths").cast("long").alias("deaths"))


def deaths_by_parish(persons: DataFrame, crash_raw: DataFrame) -> DataFrame:
    """Deaths per crash year and crash parish code: killed persons matched
    to their crash; persons without a crash are ignored."""
    return deaths_per_parish(deaths_by_crash(persons), crash_raw)


def run_deaths_by_parish(spark: SparkSession, source: str, out: str, crash_raw: DataFrame,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the running death counts until caught up; returns the current
    deaths per crash year and parish code.

    The stream keeps deaths per crash key (state only for crashes with a
    death) and does no join, so each micro-batch costs in proportion to its
    own rows instead of re-reading and re-shuffling the crash table. The
    crash attributes are attached once, when the result is read, which also
    matches persons whose crash row was loaded after them."""
    sink = UpdateLog(out)
    stream = deaths_by_crash(table_stream(spark, source, "fact_person", max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return deaths_per_parish(sink.read(spark, ["crash_sk"], DEATHS_BY_CRASH_SCHEMA), crash_raw)


DAILY_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("crash_type", T.StringType()),
    T.StructField("crashes", T.LongType()),
])


def daily_loads(crashes: DataFrame) -> DataFrame:
    """Crashes loaded per UTC day and class, in one-day tumbling windows of
    load time (windows are aligned to the epoch, so to UTC days whatever the
    session time zone).

    There is no watermark: it would drop rows that arrive late. The state is one
    row per day and class, so it can stay."""
    c = crashes.withColumn("crash_type", X.crash_class("crash_severity_code", other="Other"))
    agg = c.groupBy(F.window("etl_load_ts", "1 day"), "crash_type").agg(F.count(F.lit(1)).alias("crashes"))
    start_day = F.floor(F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int")
    return agg.select(F.date_from_unix_date(start_day).alias("load_date"), "crash_type", "crashes")


CLOSED_DAYS_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()), T.StructField("closed", T.BooleanType())])


class DailyLog(UpdateLog):
    """Update log that also records which days are complete.

    A day closes once a load ``lateness`` days after it has been seen, and a row
    that arrives for it later opens it again until the next micro-batch."""

    def __init__(self, out: str, lateness: int = 3):
        super().__init__(out)
        self.lateness = lateness
        self.days = UpdateLog(f"{self.out}/closed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        seen = self.read(spark, ["load_date", "crash_type"], DAILY_SCHEMA).select("load_date").distinct()
        changed = batch.select("load_date").distinct().withColumn("changed", F.lit(True))
        before = self.closed_days(spark).withColumnRenamed("closed", "was_closed")
        newest = seen.agg(F.max("load_date")).first()[0]
        days = seen.join(changed, "load_date", "left").join(before, "load_date", "left")
        complete = F.col("load_date") <= F.date_sub(F.lit(newest), self.lateness)
        late = F.coalesce("was_closed", F.lit(False)) & F.col("changed").isNotNull()
        days = days.select("load_date", (complete & ~late).alias("closed"), "was_closed")
        self.days(days.where(~F.col("closed").eqNullSafe(F.col("was_closed"))).drop("was_closed"), batch_id)

    def closed_days(self, spark: SparkSession) -> DataFrame:
        """Every day seen so far and whether it is closed."""
        return self.days.read(spark, ["load_date"], CLOSED_DAYS_SCHEMA)


def run_daily_loads(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the daily load counts until caught up; returns the counts per day and class."""
    sink = DailyLog(out)
    stream = daily_loads(table_stream(spark, source, "fact_crash", max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return sink.read(spark, ["load_date", "crash_type"], DAILY_SCHEMA)


def run_arrest_dedupe(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends each new arrest_pk once to a Parquet table, however far apart
    the copies arrive (keys are kept in the state store, no watermark)."""
    stream = table_stream(spark, source, "fact_dwi_arrest", max_files_per_trigger).dropDuplicates(["arrest_pk"])
    _run(stream.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table"),
         f"{out}/_checkpoint")
    return spark.read.schema(RAW_SCHEMAS["fact_dwi_arrest"]).parquet(f"{out}/table")


def run_late_crash_alerts(spark: SparkSession, source: str, out: str, days: int = 180,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Emits one alert row per crash loaded more than ``days`` days after its
    crash date, to a Parquet table (stateless, exactly once through the sink)."""
    stream = late_loads(table_stream(spark, source, "fact_crash", max_files_per_trigger), days)
    _run(stream.writeStream.outputMode("append").format("parquet").option("path", f"{out}/alerts"),
         f"{out}/_checkpoint")
    schema = T.StructType([
        T.StructField("crash_pk", T.LongType()), T.StructField("crash_year", T.IntegerType()),
        T.StructField("crash_date", T.DateType()), T.StructField("etl_load_ts", T.TimestampType()),
        T.StructField("lag_days", T.IntegerType()),
    ])
    return spark.read.schema(schema).parquet(f"{out}/alerts")

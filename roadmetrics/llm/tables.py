"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadmetrics.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame and read it back: later steps start from the files.

    This cuts the lineage, so a step runs once however often its result is
    used, and a lost executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """Have the session hand its rows to Python in batches of at most ``rows``.

    Whole texts are large rows: the default batch of 10,000 of them takes
    hundreds of megabytes in every worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting, "10000")) <= rows:
        df.sparkSession.conf.set(setting, str(rows))
    return df

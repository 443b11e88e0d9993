"""Reading warehouse tables out of a relational database over JDBC.

The read is split into ranges of a numeric key so executors pull ranges in
parallel; Spark's JDBC source turns ``column``, bounds and ``numPartitions``
into one ``WHERE`` range per partition, the first and last open-ended, so no
row is lost or read twice whatever the bounds. When the first driver cannot
connect, the next one in the list is tried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, driver: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, read with one aggregate query in the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (
        spark.read.format("jdbc").option("url", url).option("dbtable", query).option("driver", driver)
        .options(**(properties or {})).load().first()
    )
    if row is None or row[0] is None:
        return 0, 0
    return int(row[0]), int(row[1])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    drivers: Sequence[str],
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads ``table`` in ``num_partitions`` key ranges, trying each driver class
    in turn until one connects."""
    errors = []
    for driver in drivers:
        try:
            lo, hi = key_bounds(spark, url, table, partition_column, driver, properties)
            df = (
                spark.read.format("jdbc")
                .option("url", url)
                .option("dbtable", table)
                .option("driver", driver)
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi + 1))
                .option("numPartitions", str(num_partitions))
                .options(**(properties or {}))
                .load()
            )
            _ = df.schema
            return df
        except Exception as e:
            errors.append(f"{driver}: {e}")
    raise ConnectionError("no JDBC driver could read the table: " + "; ".join(errors))


def land_parquet(df: DataFrame, path: str, key: str) -> None:
    """Writes an extracted table as Parquet, sorted by key within files."""
    df.sortWithinPartitions(F.col(key)).write.mode("errorifexists").parquet(path)

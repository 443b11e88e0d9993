"""Report sinks: one output per area, or one ordered output for all areas, and
a sink for numbered listings.

The report sinks write the 58-row grid produced by ``report_full``; positions
are kept as columns (``page_no``, ``row_no``) so readers can restore the order
whatever the file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_by_area(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes one folder per area (``level=.../area=...``), rows in grid order.

    Rows are hash-partitioned by area, so each area's 58 rows land in one task
    and one file, sorted by row number; the number of areas bounds the tasks."""
    (
        report.repartition("level", "area")
        .sortWithinPartitions("level", "area", "row_no")
        .write.mode("errorifexists")
        .partitionBy("level", "area")
        .format(fmt)
        .option("header", "true")
        .save(path)
    )


def write_combined(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes all areas as one ordered report: the state first, then parishes
    by name, each page's rows in grid order.

    A global sort range-partitions by page, so part files follow page order
    and no single task has to hold the whole report."""
    (
        report.orderBy("page_no", "row_no")
        .write.mode("errorifexists")
        .format(fmt)
        .option("header", "true")
        .save(path)
    )


def write_listing(listing: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes a listing in the order of its ``position`` column, across part files too."""
    listing.orderBy("position").write.mode("errorifexists").format(fmt).option("header", "true").save(path)

"""Joins of the warehouse: persons to their crash, facts to the parish roster
and to the yearly unit costs, and measure frames to their denominators.

No join carries a broadcast hint. The two dimensions (roster, unit costs) are
small and fixed, so the planner's size check broadcasts them; the crash side
of the person join grows with the data and is left to the planner and AQE,
which broadcast it only while its measured size stays under the threshold and
otherwise shuffle both sides on the crash key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.session import in_small_tasks


def crash_persons(
    person: DataFrame,
    crash: DataFrame,
    person_cols: Sequence[str],
    crash_cols: Sequence[str],
    person_filter: Column | None = None,
    crash_filter: Column | None = None,
) -> DataFrame:
    """Inner one-to-many join of persons to their crash on ``crash_id``.

    Both sides are pruned to the named columns and filtered before the join,
    so the shuffle carries only what the measure needs. Persons with no crash
    and crashes with no person drop out."""
    p = in_small_tasks(person)
    if person_filter is not None:
        p = p.filter(person_filter)
    p = p.select("crash_id", *[c for c in person_cols if c != "crash_id"])
    c = crash
    if crash_filter is not None:
        c = c.filter(crash_filter)
    c = c.select("crash_id", *[x for x in crash_cols if x != "crash_id"])
    return p.join(c, "crash_id", "inner")


def with_roster(df: DataFrame, parish: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the roster ``parish_name`` for ``parish_code``.

    ``inner`` drops codes that are not on the roster; ``left`` keeps them with
    a NULL name. Any name column already on ``df`` is replaced."""
    left = df.drop("parish_name") if "parish_name" in df.columns else df
    return left.join(parish.select("parish_code", "parish_name"), "parish_code", how)


def unique_unit_costs(unit_cost: DataFrame) -> DataFrame:
    """The unit-cost table, failing the plan with a clear error when a year is
    given twice or is NULL.

    The check runs inside the query (``raise_error``), so measures that use
    the costs fail instead of multiplying cost rows; the table is one row per
    year, so the grouping is tiny."""
    counted = unit_cost.groupBy("year").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c).alias(c) for c in ("fatality_cost", "injury_cost", "no_injury_cost", "vehicle_cost")],
    )
    checked_year = (
        F.when(
            F.col("year").isNull(),
            F.raise_error(F.lit("unit cost table has a row with no year")),
        )
        .when(
            F.col("_rows") > 1,
            F.raise_error(
                F.concat(
                    F.lit("unit cost year "),
                    F.col("year").cast("string"),
                    F.lit(" appears "),
                    F.col("_rows").cast("string"),
                    F.lit(" times; expected one row per year"),
                )
            ),
        )
        .otherwise(F.col("year"))
    )
    return counted.select(
        checked_year.cast("int").alias("year"),
        "fatality_cost",
        "injury_cost",
        "no_injury_cost",
        "vehicle_cost",
    )


def single_match(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fails the plan when more than one row shares ``keys``.

    Used where report rows attach to an area by its exact name: two rows for
    one name, year and class would otherwise be silently double-counted."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    guard = F.when(
        n > 1,
        F.raise_error(F.concat(F.lit(f"{what}: several rows for one key ("), key_text, F.lit(")"))),
    )
    first = keys[0]
    return df.withColumn(first, F.coalesce(guard.cast(df.schema[first].dataType), F.col(first)))

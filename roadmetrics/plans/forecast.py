"""How many crashes are still to reach the warehouse.

Records arrive days to years after their crash. How late they tend to be can only
be seen from those that are here already, and a crash of last month can't have
come a year late yet. So for each number of days the share of records that came
exactly then is taken among those that came by then, from crashes old enough to
show it. Multiplying what is left after each later day gives the share of crashes
of any age that is already loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X

_DAY = 86_400_000_000


def expected_crashes(crash: DataFrame, as_of: datetime) -> DataFrame:
    """Loaded and expected crashes per month of the crash and class, from the raw crash table.

    Only rows loaded before ``as_of`` count. Months run from the earliest with a
    crash to the last one that ended by then, with zeros where there are none. One
    curve serves all classes. It is worked out over days, so its size is bounded by
    the calendar. A record dated after its load counts as loaded at once.
    """
    seen = int((as_of.timestamp() - 1e-6) // 86_400)  # the last day of which loads are known
    day = F.unix_date("crash_date")
    known = crash.where((F.col("etl_load_ts") < F.lit(as_of)) & F.col("crash_date").isNotNull()).select(
        day.alias("day"), X.crash_class("crash_severity_code").alias("crash_type"),
        F.greatest(F.floor(F.unix_micros("etl_load_ts") / F.lit(_DAY)) - day, F.lit(0)).cast("int").alias("lag")).where("crash_type is not null")
    counted = known.groupBy("day", "crash_type", "lag").agg(F.count("*").alias("n"))

    # A crash is under view from the day it came (its lag) to its age: it enters at the one and leaves after the other.
    age = F.greatest(F.lit(seen) - F.col("day"), F.col("lag"))
    changes = counted.select(F.inline(F.array(
        F.struct(F.col("lag").alias("after"), F.col("n").alias("came"), F.col("n").alias("change")),
        F.struct((age + 1).alias("after"), F.lit(0).cast("long").alias("came"), (-F.col("n")).alias("change")))))
    by_day = changes.groupBy("after").agg(F.sum("came").alias("came"), F.sum("change").alias("change"))
    so_far, later = Window.orderBy("after"), Window.orderBy(F.desc("after")).rowsBetween(Window.unboundedPreceding, -1)
    curve = by_day.withColumn("viewed", F.sum("change").over(so_far))
    # Of those under view, the share that had come before this day; without any view, nothing is known to be missing.
    before = F.when(F.col("viewed") > F.col("came"), F.log(1 - F.col("came") / F.col("viewed"))).otherwise(F.lit(0.0))
    curve = curve.select("after", F.exp(F.coalesce(F.sum(before).over(later), F.lit(0.0))).alias("loaded_share"))
    until = F.coalesce(F.lead("after").over(so_far) - 1, F.col("after"))
    shares = curve.withColumn("until", until).select(F.explode(F.sequence("after", "until")).alias("age"), "loaded_share")  # beyond the last age all is loaded

    month = F.trunc(F.date_from_unix_date("day"), "month")
    daily = counted.groupBy("day", "crash_type").agg(F.sum("n").alias("n")).withColumn("age", F.greatest(F.lit(seen) - F.col("day"), F.lit(0)))
    daily = daily.join(shares, "age", "left")
    monthly = daily.groupBy(month.alias("crash_month"), "crash_type").agg(
        F.sum("n").alias("loaded"), F.sum(F.col("n") / F.coalesce("loaded_share", F.lit(1.0))).alias("expected"))
    end = F.date_from_unix_date(F.lit(int(as_of.timestamp() // 86_400)))
    spine = known.agg(F.min("day").alias("day")).where("day is not null").select(
        F.explode(F.sequence(month, F.add_months(F.trunc(end, "month"), -1), F.expr("interval 1 month"))).alias("crash_month"))
    out = spine.select("*", X.each_of(X.CRASH_CLASSES, "crash_type")).join(monthly, ["crash_month", "crash_type"], "left")
    return out.select("crash_month", "crash_type", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
                      F.greatest(F.coalesce("expected", F.lit(0.0)), F.coalesce("loaded", F.lit(0)).cast("double")).alias("expected"))

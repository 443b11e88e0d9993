"""Shared aggregates behind the measures of one report window.

Every measure reduces to a handful of compact aggregates of the fact tables;
planned one by one, each filters its year column before any join, so the
filter reaches the Parquet scan:

* ``crash_cube`` - crashes counted by year, parish code and name, both
  severity codes and the young-driver and alcohol flags;
* ``drivers`` - licensed drivers summed per year and parish code;
* ``person_counts`` - person rows joined to their crash, counted by crash
  year, crash parish, train flag and the injury, person-type and body codes;
* ``casualty_counts`` - the same rows selected by the person's own year and
  counted by that year, crash parish and injury code;
* ``killed`` - distinct persons, drivers and unbelted drivers killed per
  crash year and parish code, and per crash year statewide;
* ``vehicles`` - distinct vehicles per crash year and parish code, and per
  crash year statewide;
* ``train_crashes`` - crashes with persons and those with a train person, per
  crash year and parish.

When the report writes its inputs, every person aggregate (the person and
casualty counts, persons killed, vehicles and train crashes) comes from one
person-crash join and one grouping-sets aggregation (``crash_person_cube``),
so the largest table is shuffled to its crash once for all five. That join
keeps rows whose crash year or person year is in the window, so it reads the
crash table unfiltered (the separate plans do too, between them: casualties
select by person year and take any crash). A single measure plans its part
on its own.

Their size is bounded by years x parishes x code values, not by the number
of crashes, so the heavy work - one pass over each fact table and the
person-crash join - happens while building them. Measures then only regroup
these small tables.

``materialized()`` writes each aggregate as a Parquet table under the
session's shared checkpoint folder and reads it back, cutting the lineage:
the report then plans over a few small tables instead of re-planning every
scan and join once per measure, and a lost executor only re-reads the
written tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X
from roadmetrics.operators.joins import crash_persons
from roadmetrics.session import run_dir
from roadmetrics.sources.warehouse import Warehouse


# Keys of the person counts: crash year, crash parish, train flag and codes.
_CODE_KEYS = (
    "crash_year", "parish_code", "parish_name", "train_involved", "injury_code", "person_type_code", "body_type_code",
)

# Aggregates that are parts of ``crash_person_cube``.
_CUBE_PARTS = ("person_counts", "casualty_counts", "killed", "vehicles", "train_crashes")


def _grouping_id(keys: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per key, most
    significant first, set when the key is not grouped."""
    n = len(keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in grouped)


class MeasureInputs:
    """Lazily built shared aggregates of a warehouse for a year range."""

    def __init__(self, w: Warehouse, years: Sequence[int]):
        first, last = (int(y) for y in years)
        if first > last:
            raise ValueError(f"first year {first} is after last year {last}")
        self.w = w
        self.first, self.last = first, last
        self._frames: dict[str, DataFrame] = {}

    @property
    def years(self) -> tuple[int, int]:
        return self.first, self.last

    def covers(self, years: Sequence[int]) -> bool:
        first, last = (int(y) for y in years)
        return first == self.first and last == self.last

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    def _in_range(self, col: str):
        return F.col(col).between(self.first, self.last)

    @cached_property
    def crash_cube(self) -> DataFrame:
        def build():
            c = self.w.crash.filter(self._in_range("crash_year"))
            return c.groupBy(
                "crash_year", "parish_code", "parish_name", "severity_code", "cmv_severity_code",
                "young_driver", "predicted_alcohol",
            ).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("crash_count").cast("long").alias("weight"),
            )
        return self._get("crash_cube", build)

    @cached_property
    def drivers(self) -> DataFrame:
        def build():
            dp = self.w.driver_population.filter(self._in_range("year"))
            return dp.groupBy("year", "parish_code").agg(
                F.sum("licensed_drivers").cast("long").alias("drivers"),
                F.sum("youth_licensed_drivers").cast("long").alias("young_drivers"),
            )
        return self._get("drivers", build)

    def crash_person_cube(self, parts: Sequence[str] = _CUBE_PARTS) -> DataFrame:
        """Person rows joined to their crash once and aggregated once, as one
        table of tagged parts (``part``), each equal to the aggregate of that
        name:

        * 'person_counts' and 'casualty_counts' - rows by crash year (or the
          person's own year), crash parish and codes (``rows``);
        * 'killed' - distinct persons killed (``fatalities``), and among them
          drivers and unbelted drivers, per crash year and parish code
          (``level`` 'parish') and per crash year (``level`` 'state');
        * 'vehicles' - distinct non-NULL vehicles, at the same two levels;
        * 'train_crashes' - crashes with persons, and those with a train
          person, per crash year and parish.

        Only the ``parts`` asked for are computed. The join keeps rows whose
        crash year is in the years (with casualties, also those whose person
        year is) and one grouping-sets aggregation computes every part, so the persons
        are scanned and shuffled to their crash once rather than once per
        part. Persons, vehicles and crashes are grouped by their keys, so a
        vehicle or person seen in two parishes counts once in each and once
        for the state. A person counts as a driver, or unbelted, if any of
        their rows in the group says so."""
        def build():
            in_crash_years = self._in_range("crash_year")
            by_person_year = "casualty_counts" in parts
            j = crash_persons(
                self.w.person,
                self.w.crash,
                ["person_id", "person_year", "vehicle_id", "injury_code", "person_type_code", "body_type_code",
                 "unrestrained"],
                ["crash_year", "parish_code", "parish_name", "train_involved"],
                crash_filter=None if by_person_year else in_crash_years,
            )
            if by_person_year:
                j = j.filter(in_crash_years | self._in_range("person_year"))
            killed = F.col("injury_code") == X.KILLED
            driver = F.coalesce(F.col("person_type_code") == X.DRIVER, F.lit(False))
            unbelted = driver & F.coalesce(F.col("unrestrained"), F.lit(False))
            j = j.select(
                *_CODE_KEYS, "person_year", "crash_id", "vehicle_id",
                F.when(killed, F.col("person_id")).alias("killed_id"),
                F.when(killed, driver).alias("driver"),
                F.when(killed, unbelted).alias("unbelted_driver"),
                F.coalesce(F.col("body_type_code") == X.TRAIN_BODY, F.lit(False)).alias("train_body"),
            )
            sets = {
                "codes": ("person_counts", list(_CODE_KEYS)),
                "casualties": ("casualty_counts", ["person_year", "parish_code", "parish_name", "injury_code"]),
                "killed_parish": ("killed", ["crash_year", "parish_code", "killed_id"]),
                "killed_state": ("killed", ["crash_year", "killed_id"]),
                "vehicles_parish": ("vehicles", ["crash_year", "parish_code", "vehicle_id"]),
                "vehicles_state": ("vehicles", ["crash_year", "vehicle_id"]),
                "crashes": ("train_crashes", ["crash_year", "parish_code", "parish_name", "crash_id"]),
            }
            keys = [*_CODE_KEYS, "person_year", "crash_id", "killed_id", "vehicle_id"]
            gid = {name: _grouping_id(keys, cols) for name, (_, cols) in sets.items()}
            g = j.groupingSets([cols for part, cols in sets.values() if part in parts], *keys).agg(
                F.grouping_id().alias("_set"),
                F.count(F.lit(1)).alias("rows"),
                F.max("driver").alias("driver"),
                F.max("unbelted_driver").alias("unbelted_driver"),
                F.max("train_body").alias("train_body"),
            )

            # Second step, one aggregation for every set: persons, vehicles and
            # crashes (one row each per group after the first step) are
            # counted per group; the code and casualty rows pass through.
            def in_set(*names: str) -> Column:
                return F.col("_set").isin(*[gid[n] for n in names])

            keep = (
                (in_set("codes", "crashes") & in_crash_years)
                | (in_set("casualties") & self._in_range("person_year"))
                | (in_set("killed_parish", "killed_state") & F.col("killed_id").isNotNull() & in_crash_years)
                | (in_set("vehicles_parish", "vehicles_state") & F.col("vehicle_id").isNotNull() & in_crash_years)
            )
            counted = g.filter(keep).groupBy("_set", *_CODE_KEYS, "person_year").agg(
                F.sum("rows").alias("rows"),
                F.count(F.lit(1)).alias("members"),
                X.count_where(F.col("driver")).alias("drivers_killed"),
                X.count_where(F.col("unbelted_driver")).alias("unrestrained_killed"),
                X.count_where(F.col("train_body")).alias("train_crashes"),
            )
            part = (
                F.when(in_set("codes"), F.lit("person_counts"))
                .when(in_set("casualties"), F.lit("casualty_counts"))
                .when(in_set("killed_parish", "killed_state"), F.lit("killed"))
                .when(in_set("vehicles_parish", "vehicles_state"), F.lit("vehicles"))
                .otherwise(F.lit("train_crashes"))
            )
            level = (
                F.when(in_set("killed_parish", "vehicles_parish"), F.lit("parish"))
                .when(in_set("killed_state", "vehicles_state"), F.lit("state"))
            )

            def members(*names: str) -> Column:
                return F.when(in_set(*names), F.col("members"))

            return counted.select(
                part.alias("part"), *_CODE_KEYS, "person_year",
                F.when(in_set("codes", "casualties"), F.col("rows")).alias("rows"),
                F.when(in_set("killed_parish", "killed_state"), F.col("drivers_killed")).alias("drivers_killed"),
                F.when(in_set("killed_parish", "killed_state"), F.col("unrestrained_killed"))
                .alias("unrestrained_killed"),
                members("killed_parish", "killed_state").alias("fatalities"),
                members("vehicles_parish", "vehicles_state").alias("vehicles"),
                members("crashes").alias("crashes"),
                F.when(in_set("crashes"), F.col("train_crashes")).alias("train_crashes"),
                level.alias("level"),
            )
        return build()

    def _part(self, name: str, cols: Sequence[str], narrow) -> DataFrame:
        """One part of the person-crash cube: read from the cube when it has
        been written (the report), else planned on its own (``narrow``), so a
        single measure pushes its own filters into the scans and skips the
        other parts' grouping sets."""
        if "crash_person_cube" in self._frames:
            return self._get(name, lambda: self._frames["crash_person_cube"].filter(F.col("part") == name).select(*cols))
        return self._get(name, narrow)

    def _crash_persons(self, person_cols: Sequence[str], person_filter=None) -> DataFrame:
        return crash_persons(
            self.w.person,
            self.w.crash,
            person_cols,
            ["crash_year", "parish_code", "parish_name", "train_involved"],
            person_filter=person_filter,
            crash_filter=self._in_range("crash_year"),
        )

    @property
    def person_counts(self) -> DataFrame:
        """Person rows of crashes in the years, counted by crash year, crash
        parish, train flag and the injury, person-type and body codes."""
        def narrow():
            j = self._crash_persons(["injury_code", "person_type_code", "body_type_code"])
            return j.groupBy(*_CODE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
        return self._part("person_counts", [*_CODE_KEYS, "rows"], narrow)

    @property
    def casualty_counts(self) -> DataFrame:
        """Person rows whose own year is in the years and that match a crash,
        counted by person year, crash parish and injury code."""
        def narrow():
            j = crash_persons(
                self.w.person,
                self.w.crash,
                ["person_year", "injury_code"],
                ["parish_code", "parish_name"],
                person_filter=self._in_range("person_year"),
            )
            return j.groupBy("person_year", "parish_code", "parish_name", "injury_code").agg(
                F.count(F.lit(1)).alias("rows")
            )
        return self._part(
            "casualty_counts", ["person_year", "parish_code", "parish_name", "injury_code", "rows"], narrow
        )

    @property
    def killed(self) -> DataFrame:
        """Persons killed, counted per (crash year, parish code) with ``level``
        'parish' and per crash year statewide with ``level`` 'state' (code
        NULL): distinct drivers killed, distinct unbelted drivers killed and
        distinct persons killed. A person is a driver, or unbelted, if any of
        their rows in the group says so."""
        def narrow():
            j = self._crash_persons(
                ["person_id", "person_type_code", "unrestrained"], person_filter=F.col("injury_code") == X.KILLED
            )
            driver = F.coalesce(F.col("person_type_code") == X.DRIVER, F.lit(False))
            unbelted = driver & F.coalesce(F.col("unrestrained"), F.lit(False))
            people = j.groupBy("crash_year", "parish_code", "person_id").agg(
                F.max(driver).alias("driver"), F.max(unbelted).alias("unbelted_driver")
            )
            counts = [
                X.count_where(F.col("driver")).alias("drivers_killed"),
                X.count_where(F.col("unbelted_driver")).alias("unrestrained_killed"),
                F.count(F.lit(1)).alias("fatalities"),
            ]
            parish = people.groupBy("crash_year", "parish_code").agg(*counts).withColumn("level", F.lit("parish"))
            statewide = people.groupBy("crash_year", "person_id").agg(
                F.max("driver").alias("driver"), F.max("unbelted_driver").alias("unbelted_driver")
            )
            state = statewide.groupBy("crash_year").agg(*counts).select(
                "crash_year", F.lit(None).cast("int").alias("parish_code"),
                "drivers_killed", "unrestrained_killed", "fatalities", F.lit("state").alias("level"),
            )
            return parish.unionByName(state)
        return self._part(
            "killed", ["crash_year", "parish_code", "drivers_killed", "unrestrained_killed", "fatalities", "level"],
            narrow,
        )

    @property
    def vehicles(self) -> DataFrame:
        """Distinct vehicles per (crash year, parish code) with ``level`` 'parish',
        and per crash year with ``level`` 'state' (parish_code NULL)."""
        def narrow():
            j = self._crash_persons(["vehicle_id"], person_filter=F.col("vehicle_id").isNotNull())
            parish = j.groupBy("crash_year", "parish_code").agg(
                F.count_distinct("vehicle_id").alias("vehicles")
            ).withColumn("level", F.lit("parish"))
            state = j.groupBy("crash_year").agg(
                F.count_distinct("vehicle_id").alias("vehicles")
            ).select("crash_year", F.lit(None).cast("int").alias("parish_code"), "vehicles", F.lit("state").alias("level"))
            return parish.unionByName(state)
        return self._part("vehicles", ["crash_year", "parish_code", "vehicles", "level"], narrow)

    @property
    def train_crashes(self) -> DataFrame:
        """Crashes in the years that have a person row, and those among them
        with a person in a train (body type), per crash year and parish."""
        def narrow():
            per_crash = self.w.person.groupBy("crash_id").agg(
                F.max(F.coalesce(F.col("body_type_code") == X.TRAIN_BODY, F.lit(False))).alias("train_body")
            )
            c = self.w.crash.filter(self._in_range("crash_year")).select(
                "crash_id", "crash_year", "parish_code", "parish_name"
            )
            j = c.join(per_crash, "crash_id", "inner")
            return j.groupBy("crash_year", "parish_code", "parish_name").agg(
                F.count(F.lit(1)).alias("crashes"),
                X.count_where(F.col("train_body")).alias("train_crashes"),
            )
        return self._part(
            "train_crashes", ["crash_year", "parish_code", "parish_name", "crashes", "train_crashes"], narrow
        )

    def materialized(self, names: Sequence[str] | None = None) -> MeasureInputs:
        """A copy whose aggregates are written now as Parquet tables in a fresh
        folder under the shared checkpoint folder and read back from there.

        ``names`` limits which aggregates are written (default: all). The
        writes are independent jobs and are submitted together, so the
        scheduler runs them side by side."""
        spark = self.w.parish.sparkSession
        base = run_dir(spark, "measure-inputs")
        out = MeasureInputs(self.w, (self.first, self.last))
        wanted = list(names or (
            "crash_cube", "drivers", "person_counts", "casualty_counts", "killed", "vehicles", "train_crashes"
        ))
        # Several person-crash parts are written once, as the cube they come
        # from; a part alone has its own plan, whose filters reach the scans.
        parts = [n for n in wanted if n in _CUBE_PARTS]
        tables = [n for n in wanted if n not in parts or len(parts) == 1]
        frames = {name: getattr(self, name) for name in tables}
        if len(parts) > 1:
            tables.append("crash_person_cube")
            frames["crash_person_cube"] = self.crash_person_cube(parts)

        def write(name: str) -> None:
            frames[name].write.mode("errorifexists").parquet(f"{base}/{name}")

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, tables))
        for name in tables:
            out._frames[name] = spark.read.schema(frames[name].schema).parquet(f"{base}/{name}")
        return out


def inputs_for(w: Warehouse, years: Sequence[int], inputs: MeasureInputs | None) -> MeasureInputs:
    """The given inputs if they cover ``years``, else fresh lazy ones."""
    if inputs is not None and inputs.covers(years):
        return inputs
    return MeasureInputs(w, years)

"""From measures to report: the roster of areas, every metric for every area
and year (gap-filled, with the change between the last two years), the ten
formatted sections and the 58-row page grid with page numbers.

The whole report is one plan. Each measure is aggregated once for all areas,
turned into long (area, year, metric, value) rows and attached to one spine of
roster areas x years x metrics; the change comes from one window over
(area, metric). Areas are a column, never a loop, so the number of jobs does
not depend on the number of parishes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmetrics import FIRST_PAGE
from roadmetrics.functions import expr as X
from roadmetrics.operators.joins import single_match
from roadmetrics.plans import measures as M
from roadmetrics.plans.catalog import BANNERS, METRICS, SECTIONS, SPACERS, Metric, metrics_of
from roadmetrics.plans.inputs import MeasureInputs
from roadmetrics.sources.warehouse import Warehouse

STATE_AREA = "state"

# Shared aggregates each metric source reads.
SOURCE_INPUTS = {
    "drivers": ("drivers",),
    "crashes": ("crash_cube",),
    "casualties": ("casualty_counts", "drivers"),
    "belt": ("killed",),
    "costs": ("person_counts", "vehicles", "drivers"),
    "alcohol": ("crash_cube",),
    "dwi": (),
    "road_users": ("person_counts", "killed"),
    "trains": ("train_crashes", "person_counts"),
    "cmv": ("crash_cube",),
}


def prepared_inputs(w: Warehouse, years: Sequence[int], sources: Iterable[str]) -> MeasureInputs:
    """Shared aggregates for the sources (and the roster), written to the
    checkpoint folder once so every measure of the report reads them."""
    names = ["drivers"]
    for s in sources:
        names += [n for n in SOURCE_INPUTS[s] if n not in names]
    return MeasureInputs(w, years).materialized(names)


def _years(years: Sequence[int]) -> tuple[int, int]:
    first, last = (int(y) for y in years)
    if first > last:
        raise ValueError(f"first year {first} is after last year {last}")
    return first, last


def _report_years(years: Sequence[int]) -> tuple[int, int]:
    first, last = _years(years)
    if last - first < 1:
        raise ValueError("a report needs at least two years to show a change")
    return first, last


def area_roster(w: Warehouse, years: Sequence[int], inputs: MeasureInputs | None = None) -> DataFrame:
    """The areas that get a report: the state, and each roster parish with
    licensed-driver rows in the years (by its exact roster name)."""
    parishes = (
        M.licensed_drivers(w, years, M.PARISH, inputs)
        .select(F.lit(M.PARISH).alias("level"), F.col("parish_name").alias("area"))
        .distinct()
    )
    spark = w.parish.sparkSession
    state = spark.createDataFrame([(M.STATE, STATE_AREA)], "level string, area string")
    return state.unionByName(parishes)


def page_numbers(roster: DataFrame, first_page: int = FIRST_PAGE) -> DataFrame:
    """Page of each area: the state first, then parishes by name in code-point order.

    The window has no partition key, so it runs in one task; it only ever sees
    the roster (one row per parish), never fact rows."""
    order = Window.orderBy(F.when(F.col("level") == M.STATE, 0).otherwise(1), F.col("area"))
    return roster.withColumn("page_no", (F.row_number().over(order) + (first_page - 1)).cast("int"))


_CATALOG_TYPES = (
    ("row_no", "int"), ("label", "string"), ("kind", "string"), ("source", "string"),
    ("category", "string"), ("metric_column", "string"), ("fill", "double"), ("fill_nulls", "boolean"),
)


def _catalog_fields(m: Metric) -> tuple:
    return (m.row_no, m.label, m.kind, m.source, m.category, m.column,
            None if m.fill is None else float(m.fill), m.fill_nulls)


# Stands for "no category" in metric keys; never a category value.
_NO_CATEGORY = "\u0000"


def _metric_key(category: str | None, column: str) -> str:
    return f"{_NO_CATEGORY if category is None else category}|{column}"


def _sql_literal(value, sql_type: str) -> str:
    """A typed SQL literal of a Python value (string, number, bool or None)."""
    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, str):
        text = "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    else:
        text = repr(value)
    return f"CAST({text} AS {sql_type})"


def _entries(rows: Iterable[tuple], types: Sequence[tuple[str, str]]) -> Column:
    """A generator of one row per literal tuple, with the named, typed fields.

    Selected next to a frame's columns it repeats each row once per entry,
    so spines of areas x fixed rows need no join. The array is one SQL
    expression, parsed once."""
    structs = [
        "named_struct(" + ", ".join(
            f"'{n}', {_sql_literal(v, t)}" for v, (n, t) in zip(row, types, strict=True)
        ) + ")"
        for row in rows
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def _catalog_entries(metrics: Iterable[Metric]) -> Column:
    return _entries([_catalog_fields(m) for m in metrics], _CATALOG_TYPES)


# Measure and category column behind each metric source, and the level that
# gives one row per parish name: a name can stand beside several codes on the
# crashes, so measures that keep the stored names are added up by name.
_SOURCES = {
    "drivers": (M.licensed_drivers, None, M.PARISH),
    "crashes": (M.crashes, "crash_type", M.NAME),
    "casualties": (M.casualty_rates, "injury_status", M.NAME),
    "belt": (M.safety_belt, None, M.PARISH),
    "costs": (M.costs, None, M.PARISH),
    "alcohol": (M.alcohol_shares, "crash_type", M.NAME),
    "dwi": (M.dwi_arrests, None, M.PARISH),
    "road_users": (M.road_users, None, M.PARISH),
    "trains": (M.trains, None, M.NAME),
    "cmv": (M.cmv_crashes, "crash_type", M.NAME),
}


def _source_frame(w: Warehouse, years: Sequence[int], source: str, level: str,
                  inputs: MeasureInputs | None) -> tuple[DataFrame, str | None]:
    """The measure behind a metric source, with its category column."""
    if source not in _SOURCES:
        raise ValueError(f"unknown metric source {source!r}")
    measure, category, by_name = _SOURCES[source]
    return measure(w, years, by_name if level == M.PARISH else level, inputs), category


def metric_values(w: Warehouse, years: Sequence[int], sources: Iterable[str],
                  inputs: MeasureInputs | None = None) -> DataFrame:
    """Long rows (level, area, year, row_no, value) of every metric of the
    sources, for every area that has a row: parishes by the name the measure
    carries, the state as 'state'. Values are doubles; a roster that gives one
    name to two codes fails the query."""
    sources = list(dict.fromkeys(sources))
    parts = []
    for source in sources:
        metrics = metrics_of([source])
        cols = sorted({m.column for m in metrics})
        # Row number of each (category, column) of the source: a literal map
        # lookup, so matching measure columns to metrics needs no join.
        row_of = F.create_map(*[
            x for m in metrics for x in (F.lit(_metric_key(m.category, m.column)), F.lit(m.row_no))
        ])
        for level in (M.PARISH, M.STATE):
            df, cat = _source_frame(w, years, source, level, inputs)
            area = F.col("parish_name") if level == M.PARISH else F.lit(STATE_AREA)
            category = F.col(cat) if cat else F.lit(None).cast("string")
            flat = df.select(
                F.lit(level).alias("level"), area.alias("area"), F.col("year"), category.alias("category"),
                *[F.col(c).cast("double").alias(c) for c in cols],
            )
            long = flat.unpivot(["level", "area", "year", "category"], cols, "metric_column", "value")
            row_no = row_of[F.concat(F.coalesce("category", F.lit(_NO_CATEGORY)), F.lit("|"), "metric_column")]
            parts.append(
                long.select("level", "area", "year", row_no.alias("row_no"), "value").filter(
                    F.col("row_no").isNotNull()
                )
            )
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.unionByName(p)
    return single_match(joined, ["level", "area", "year", "row_no"], "report values")


def report_metrics(
    w: Warehouse, years: Sequence[int], sources: Iterable[str] | None = None,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """Every metric for every roster area and year, gap-filled, with the change
    between the last two years.

    Columns: level, area, row_no, section, label, kind, year, value (double,
    NULL when missing), change (double, NULL when it cannot be computed)."""
    first, last = _report_years(years)
    sources = list(sources) if sources is not None else list(dict.fromkeys(m.source for m in METRICS))
    section_of = {src: name for name, srcs in SECTIONS.items() for src in srcs}
    section = F.create_map(*[x for s in sources for x in (F.lit(s), F.lit(section_of[s]))])
    if inputs is None or not inputs.covers((first, last)):
        inputs = prepared_inputs(w, (first, last), sources)
    spine = area_roster(w, (first, last), inputs).select("*", X.each_year(first, last)).select(
        "*", _catalog_entries(metrics_of(sources))
    )
    values = metric_values(w, (first, last), sources, inputs).withColumn("_present", F.lit(True))
    filled = spine.join(values, ["level", "area", "year", "row_no"], "left")
    value = (
        F.when(F.col("_present").isNull(), F.col("fill"))
        .when(F.col("value").isNull() & F.col("fill_nulls"), F.col("fill"))
        .otherwise(F.col("value"))
    )
    filled = filled.withColumn("value", value)
    per_metric = Window.partitionBy("level", "area", "row_no")
    old = F.max(F.when(F.col("year") == last - 1, F.col("value"))).over(per_metric)
    new = F.max(F.when(F.col("year") == last, F.col("value"))).over(per_metric)
    change = F.when(F.col("kind") == "%", X.point_change(old, new).cast("double")).otherwise(
        X.relative_change(old, new, truncate=True)
    )
    out = filled.withColumn("change", change).withColumn("section", section[F.col("source")])
    return out.select(
        "level", "area", "row_no", "section", "label", "kind", "year", "value", "change"
    )


def _cell(kind: Column, value: Column) -> Column:
    text = (
        F.when(kind == "n", X.format_count(value, 0))
        .when(kind == "r", X.format_count(value, 1))
        .when(kind == "$", X.format_currency(value))
        .otherwise(X.format_percent(value))
    )
    return F.coalesce(text, F.lit("NaN"))


def format_wide(metrics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Formats long metric rows and lays the years out as columns y<year>."""
    first, last = _years(years)
    cells = metrics.withColumn("_cell", _cell(F.col("kind"), F.col("value")))
    cells = cells.withColumn("_change", X.format_change(F.col("change")))
    year_cols = [
        F.max(F.when(F.col("year") == y, F.col("_cell"))).alias(f"y{y}") for y in range(first, last + 1)
    ]
    wide = cells.groupBy("level", "area", "row_no", "label").agg(*year_cols, F.max("_change").alias("change"))
    return wide.select("level", "area", "row_no", "label", *[f"y{y}" for y in range(first, last + 1)], "change")


def section(w: Warehouse, years: Sequence[int], name: str, inputs: MeasureInputs | None = None) -> DataFrame:
    """One formatted report section for every area: (level, area, row_no,
    label, y<year>..., change)."""
    if name not in SECTIONS:
        raise ValueError(f"unknown section {name!r}; one of {sorted(SECTIONS)}")
    return format_wide(report_metrics(w, years, SECTIONS[name], inputs), years)


def _layout() -> Column:
    """A generator of the non-metric rows of the grid: header, banners and spacers."""
    rows = [(0, "header", None)]
    rows += [(r, "banner", text) for r, text in BANNERS.items()]
    rows += [(r, "spacer", "") for r in SPACERS]
    return _entries(rows, (("row_no", "int"), ("row_kind", "string"), ("label", "string")))


def report_full(
    w: Warehouse, years: Sequence[int], state_name: str = "STATE", first_page: int = FIRST_PAGE
) -> DataFrame:
    """The 58-row page grid of every area with its page number.

    Row 0 is the header ('Parish: <name>', the years, '% CHANGE <y-1> - <y>'),
    then the 46 metrics, 8 banners and 3 spacers at their grid positions."""
    first, last = _report_years(years)
    inputs = prepared_inputs(w, (first, last), _SOURCES)
    metrics = format_wide(report_metrics(w, years, inputs=inputs), years).withColumn("row_kind", F.lit("metric"))
    pages = page_numbers(area_roster(w, (first, last), inputs), first_page)
    year_names = [f"y{y}" for y in range(first, last + 1)]
    layout = pages.select("*", _layout())
    header_name = F.when(F.col("level") == M.STATE, F.lit(state_name)).otherwise(F.col("area"))
    is_header = F.col("row_kind") == "header"
    fixed = layout.select(
        "level", "area", "page_no", "row_no", "row_kind",
        F.when(is_header, F.concat(F.lit("Parish: "), header_name)).otherwise(F.col("label")).alias("label"),
        *[F.when(is_header, F.lit(str(y))).otherwise(F.lit("")).alias(f"y{y}") for y in range(first, last + 1)],
        F.when(is_header, F.lit(f"% CHANGE {last - 1} - {last}")).otherwise(F.lit("")).alias("change"),
    )
    body = metrics.join(pages, ["level", "area"], "inner").select(
        "level", "area", "page_no", "row_no", "row_kind", "label", *year_names, "change"
    )
    grid = fixed.unionByName(body)
    return grid.select("level", "area", "page_no", "row_no", "row_kind", "label", *year_names, "change")


def data_years(w: Warehouse) -> tuple[int, int]:
    """First and last crash year in the data (one small aggregate)."""
    row = w.crash.agg(F.min("crash_year").alias("lo"), F.max("crash_year").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the crash table is empty")
    return int(row["lo"]), int(row["hi"])


def backfill_windows(w: Warehouse, span: int = 5, years: Sequence[int] | None = None) -> DataFrame:
    """Report metrics for every ``span``-year window inside the data's years,
    one set per end year, computed from one pass over the measures.

    Measure values of a year do not depend on the window, so they are computed
    once over all years and attached to a spine of (end year, roster area of
    that window, year in window, metric); the change is taken per end year
    between its last two years. Columns: end_year plus the report_metrics
    columns."""
    lo, hi = _years(years) if years is not None else data_years(w)
    if hi - lo + 1 < span:
        raise ValueError(f"the data covers {hi - lo + 1} years, fewer than one {span}-year window")
    spark = w.parish.sparkSession
    sources = list(dict.fromkeys(m.source for m in METRICS))
    section_of = {src: name for name, srcs in SECTIONS.items() for src in srcs}
    section_map = F.create_map(*[x for s in sources for x in (F.lit(s), F.lit(section_of[s]))])
    ends = spark.range(lo + span - 1, hi + 1).select(F.col("id").cast("int").alias("end_year"))
    window_years = ends.select(
        "end_year", F.explode(F.sequence(F.col("end_year") - (span - 1), F.col("end_year"))).alias("year")
    )
    inputs = prepared_inputs(w, (lo, hi), sources)
    drivers = M.licensed_drivers(w, (lo, hi), M.PARISH, inputs).select("year", "parish_name")
    parish_areas = (
        window_years.join(drivers, "year")
        .select("end_year", F.lit(M.PARISH).alias("level"), F.col("parish_name").alias("area"))
        .distinct()
    )
    state_areas = ends.select("end_year", F.lit(M.STATE).alias("level"), F.lit(STATE_AREA).alias("area"))
    areas = state_areas.unionByName(parish_areas)
    in_window = F.explode(F.sequence(F.col("end_year") - (span - 1), F.col("end_year"))).alias("year")
    spine = areas.select("*", in_window).select("*", _catalog_entries(METRICS))
    values = metric_values(w, (lo, hi), sources, inputs).withColumn("_present", F.lit(True))
    filled = spine.join(values, ["level", "area", "year", "row_no"], "left")
    value = (
        F.when(F.col("_present").isNull(), F.col("fill"))
        .when(F.col("value").isNull() & F.col("fill_nulls"), F.col("fill"))
        .otherwise(F.col("value"))
    )
    filled = filled.withColumn("value", value)
    per_metric = Window.partitionBy("end_year", "level", "area", "row_no")
    old = F.max(F.when(F.col("year") == F.col("end_year") - 1, F.col("value"))).over(per_metric)
    new = F.max(F.when(F.col("year") == F.col("end_year"), F.col("value"))).over(per_metric)
    change = F.when(F.col("kind") == "%", X.point_change(old, new).cast("double")).otherwise(
        X.relative_change(old, new, truncate=True)
    )
    out = filled.withColumn("change", change).withColumn("section", section_map[F.col("source")])
    return out.select(
        "end_year", "level", "area", "row_no", "section", "label", "kind", "year", "value", "change"
    )


"""Outputs without reference SQL, checked against independent computations:
report metrics against the measures they come from, conformed loads and the
report sinks as exact round trips."""

import math

import pandas as pd
import pytest

from roadmetrics import jobs
from roadmetrics.plans import measures as M
from roadmetrics.plans import report as R
from roadmetrics.plans.catalog import METRICS
from roadmetrics.sources import loads as L
from roadmetrics.sources import sinks
from roadmetrics.sources.warehouse import CONFORMED, conform, load_warehouse, read_raw

YEARS = (2019, 2023)
SOURCE_MEASURE = {
    "drivers": (M.licensed_drivers, None), "crashes": (M.crashes, "crash_type"),
    "casualties": (M.casualty_rates, "injury_status"), "belt": (M.safety_belt, None), "costs": (M.costs, None),
    "alcohol": (M.alcohol_shares, "crash_type"), "dwi": (M.dwi_arrests, None), "road_users": (M.road_users, None),
    "trains": (M.trains, None), "cmv": (M.cmv_crashes, "crash_type"),
}


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return R.report_metrics(load_warehouse(spark, sf001), YEARS).toPandas()


@pytest.fixture(scope="module")
def measure_frames(spark, sf001):
    w = load_warehouse(spark, sf001)
    out = {}
    for source, (fn, _) in SOURCE_MEASURE.items():
        out[(source, "parish")] = fn(w, YEARS, "parish").toPandas()
        out[(source, "state")] = fn(w, YEARS, "state").toPandas()
    return out


def _expected(metric, frames, level, area, year):
    fn, cat = SOURCE_MEASURE[metric.source]
    df = frames[(metric.source, level)]
    sel = df[df.year == year]
    if level == "parish":
        sel = sel[sel.parish_name == area]
    if cat:
        sel = sel[sel[cat] == metric.category]
    if len(sel) == 0:
        return metric.fill
    v = sel.iloc[0][metric.column]
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return metric.fill if metric.fill_nulls else None
    return float(v)


def test_every_metric_equals_its_measure_with_fill_rules(metrics, measure_frames):
    by_row = {m.row_no: m for m in METRICS}
    sample = metrics[(metrics.level == "state") | metrics.area.isin(sorted(metrics.area.unique())[:12])]
    for r in sample.itertuples():
        want = _expected(by_row[r.row_no], measure_frames, r.level, r.area, r.year)
        got = None if pd.isna(r.value) else r.value
        assert (got is None and want is None) or got == pytest.approx(want), (r.level, r.area, r.row_no, r.year)


def test_change_follows_last_two_years(metrics):
    for (level, area, row_no), g in metrics.groupby(["level", "area", "row_no"]):
        values = dict(zip(g.year, g.value))
        old, new = values.get(2022), values.get(2023)
        change = g.change.iloc[0]
        kind = g.kind.iloc[0]
        if pd.isna(old) or pd.isna(new):
            assert pd.isna(change)
        elif kind == "%":
            assert change == pytest.approx(round(new - old, 2))
        elif int(old) == 0:
            assert pd.isna(change)
        else:
            assert change == pytest.approx(round((int(new) - int(old)) / int(old) * 100, 2))


@pytest.mark.parametrize("name", sorted(CONFORMED))
def test_conformed_tables_round_trip(spark, sf001, scratch, name):
    raw = read_raw(spark, sf001, CONFORMED[name][0])
    path = f"{scratch}/{name}"
    L.write_conformed(raw, name, path)
    back = L.read_table(spark, path, L.conformed_schema(name))
    expected = conform(raw, name)
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_report_sinks_round_trip(spark, sf0001, scratch):
    report = R.report_full(load_warehouse(spark, sf0001), YEARS)
    sinks.write_by_area(report, f"{scratch}/by_area")
    sinks.write_combined(report, f"{scratch}/combined")
    by_area = spark.read.parquet(f"{scratch}/by_area").select(*report.columns)
    combined = spark.read.parquet(f"{scratch}/combined")
    assert by_area.exceptAll(report).count() == 0 and report.exceptAll(by_area).count() == 0
    assert combined.exceptAll(report).count() == 0 and report.exceptAll(combined).count() == 0
    first = combined.orderBy("page_no", "row_no").first()
    assert (first.level, first.page_no, first.row_no) == ("state", 58, 0)


def test_write_jobs_return_what_they_wrote(spark, sf0001):
    assert jobs.conform_parish(spark, sf0001).count() == read_raw(spark, sf0001, "ref_parish").count()
    assert jobs.arrest_dedupe_load(spark, sf0001).count() == (
        read_raw(spark, sf0001, "fact_dwi_arrest").select("arrest_pk").distinct().count()
    )

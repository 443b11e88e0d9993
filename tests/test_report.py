"""Properties of the report: layout, fill rules, change and page order."""

import pytest

from builders import warehouse
from roadmetrics.plans import report as R
from roadmetrics.plans.catalog import GRID_ROWS, METRICS
from roadmetrics.sources.warehouse import load_warehouse

YEARS = (2019, 2023)


@pytest.fixture(scope="module")
def full(spark, sf001):
    return R.report_full(load_warehouse(spark, sf001), YEARS).toPandas()


def test_every_area_has_the_full_grid(full):
    sizes = full.groupby(["level", "area"]).size()
    assert (sizes == GRID_ROWS).all()
    assert sorted(full.row_no.unique()) == list(range(GRID_ROWS))
    assert (full[full.row_kind == "metric"].groupby("area").size() == len(METRICS)).all()


def test_pages_state_first_then_names_in_code_point_order(full):
    pages = full[["level", "area", "page_no"]].drop_duplicates().sort_values("page_no")
    assert pages.iloc[0].level == "state" and pages.iloc[0].page_no == 58
    names = list(pages[pages.level == "parish"].area)
    assert names == sorted(names)
    assert list(pages.page_no) == list(range(58, 58 + len(pages)))


def test_header_row(full):
    head = full[(full.row_no == 0) & (full.level == "state")].iloc[0]
    assert head.label == "Parish: STATE" and head.y2019 == "2019" and head.change == "% CHANGE 2022 - 2023"


def test_young_never_exceeds_total(spark, sf001):
    m = R.report_metrics(load_warehouse(spark, sf001), YEARS).toPandas()
    wide = m.pivot_table(index=["area", "year"], columns="row_no", values="value")
    for young, total in ((6, 5), (10, 9), (2, 1)):
        both = wide[[young, total]].dropna()
        assert (both[young] <= both[total]).all()


def test_page_numbers_follow_code_points(spark):
    w = warehouse(spark, parish=[dict(parish_code=1, parish_name="B"), dict(parish_code=2, parish_name="A B"),
                                 dict(parish_code=3, parish_name="A")],
                  drivers=[dict(parish_code=c, year=2020) for c in (1, 2, 3)])
    pages = R.page_numbers(R.area_roster(w, YEARS)).collect()
    assert sorted((r.page_no, r.area) for r in pages) == [(58, "state"), (59, "A"), (60, "A B"), (61, "B")]


def test_driver_section_keeps_gaps_and_prints_integers(spark):
    drivers = [dict(year=2019, licensed_drivers=1200), dict(year=2023, licensed_drivers=1500),
               dict(year=2021, licensed_drivers=1000), dict(year=2022, licensed_drivers=1000)]
    w = warehouse(spark, drivers=drivers)
    sec = {(r.level, r.row_no): r for r in R.section(w, YEARS, "licensed_drivers").collect()}
    row = sec[("parish", 1)]
    assert (row.y2019, row.y2020, row.y2021, row.y2023, row.change) == ("1,200", "NaN", "1,000", "1,500", "50.0%")


def test_crash_section_fills_counts_not_shares(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, crash_year=2023, severity_code="100", young_driver=None)],
                  drivers=[dict(year=y) for y in range(2019, 2024)])
    sec = {(r.level, r.row_no): r for r in R.section(w, YEARS, "crashes").collect()}
    assert sec[("parish", 5)].y2019 == "0" and sec[("parish", 5)].y2023 == "1"
    assert sec[("parish", 6)].y2023 == "0"
    assert sec[("parish", 7)].y2019 == "NaN" and sec[("parish", 7)].y2023 == "NaN"


def test_cmv_section_fills_absent_rows_only(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, crash_year=2023, severity_code="104", cmv_severity_code="100")],
                  drivers=[dict(year=y) for y in range(2019, 2024)])
    sec = {(r.level, r.row_no): r for r in R.section(w, YEARS, "cmv").collect()}
    assert sec[("parish", 52)].y2023 == "1" and sec[("parish", 53)].y2023 == "NaN"
    assert sec[("parish", 54)].y2023 == "0" and sec[("parish", 55)].y2023 == "0.00%"


def test_report_needs_two_years(spark):
    w = warehouse(spark)
    with pytest.raises(ValueError, match="at least two years"):
        R.report_metrics(w, (2020, 2020))


def test_backfill_windows_agree_with_single_window(spark, sf001):
    w = load_warehouse(spark, sf001)
    back = R.backfill_windows(w).filter("end_year = 2023").drop("end_year")
    one = R.report_metrics(w, YEARS)
    key = ["level", "area", "row_no", "year"]
    a = back.select(*key, "value", "change").toPandas().sort_values(key).reset_index(drop=True)
    b = one.select(*key, "value", "change").toPandas().sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_literal_entries_keep_quotes_backslashes_and_nulls(spark):
    from roadmetrics.plans.report import _entries

    # Made-up labels with characters that need escaping in SQL text.
    rows = [(1, "it's", None, True), (2, "back\\slash 'both'", 0.5, None), (3, "", -1e-05, False)]
    types = (("n", "int"), ("label", "string"), ("fill", "double"), ("flag", "boolean"))
    got = spark.range(1).select(_entries(rows, types)).collect()
    assert [tuple(r) for r in got] == rows

"""Printed report sections against cells worked out by hand, labels included."""

import contextlib
import io

import pytest

from builders import warehouse
from roadmetrics.plans import measures as M
from roadmetrics.plans import report as R
from roadmetrics.plans.inputs import MeasureInputs
from roadmetrics.sources.warehouse import load_warehouse

YEARS = (2022, 2023)

# One unbelted driver killed in 2022. In 2023 a motorcyclist and a pedestrian
# killed in a crash flagged for a train, and a person hurt in a train elsewhere.
CRASHES = [
    dict(crash_id=1, crash_year=2022, severity_code="100", predicted_alcohol=True),
    dict(crash_id=2, crash_year=2023, severity_code="100", predicted_alcohol=True, young_driver=True, train_involved=True),
    dict(crash_id=3, crash_year=2023, severity_code="101", predicted_alcohol=None),
]
PERSONS = [
    dict(person_id=1, crash_id=1, person_year=2022, injury_code="100", unrestrained=True, vehicle_id=1),
    dict(person_id=2, crash_id=2, person_year=2023, injury_code="100", body_type_code="300", vehicle_id=2),
    dict(person_id=3, crash_id=2, person_year=2023, injury_code="100", person_type_code="200"),
    dict(person_id=4, crash_id=3, person_year=2023, injury_code="101", body_type_code="600", vehicle_id=3),
    dict(person_id=5, crash_id=3, person_year=2023, injury_code="104", person_type_code="002", vehicle_id=3),
]

EXPECTED = {
    "casualties": [
        ("NUMBER OF FATALITIES", "1", "2", "100.0%"),
        ("NUMBER OF FATALITIES PER 100,000 LICENSED DRIVERS", "100.0", "200.0", "100.0%"),
        ("NUMBER OF INJURIES", "0", "1", "NaN"),
        ("NUMBER OF INJURIES PER 100,000 LICENSED DRIVERS", "0.0", "100.0", "NaN"),
    ],
    "safety_belt": [("PERCENT OF DRIVERS KILLED NOT WEARING SAFETY BELT", "100.00%", "0.00%", "-100.0%")],
    "costs": [
        ("TOTAL ESTIMATED COSTS OF TRAFFIC CRASHES (IN $1,000,000)", "$1.51", "$3.07", "200.0%"),
        ("ESTIMATED COSTS OF TRAFFIC CRASHES PER LICENSED DRIVER", "$1,507.0", "$3,075.0", "104.05%"),
    ],
    "alcohol": [
        ("NUMBER OF ALCOHOL-RELATED FATALITY CRASHES", "1", "1", "0.0%"),
        ("PERCENT OF ALCOHOL-RELATED FATALITY CRASHES", "100.00%", "100.00%", "0.0%"),
        ("NUMBER OF ALCOHOL-RELATED INJURY CRASHES", "0", "0", "NaN"),
        ("PERCENT OF ALCOHOL-RELATED INJURY CRASHES", "0.00%", "0.00%", "0.0%"),
        ("NUMBER OF ALCOHOL-RELATED FATALITY CRASHES INVOLVING DRIVERS AGES 15-24", "0", "1", "NaN"),
        ("PERCENT OF ALCOHOL-RELATED FATALITY CRASHES INVOLVING DRIVERS AGES 15-24", "0.00%", "100.00%", "100.0%"),
        ("NUMBER OF ALCOHOL-RELATED INJURY CRASHES INVOLVING DRIVERS AGES 15-24", "0", "0", "NaN"),
        ("PERCENT OF ALCOHOL-RELATED INJURY CRASHES INVOLVING DRIVERS AGES 15-24", "0.00%", "0.00%", "0.0%"),
    ],
    "road_users": [
        ("NUMBER OF PEDESTRIAN FATALITIES", "0", "1", "NaN"),
        ("PERCENT OF PEDESTRIAN FATALITIES", "0.00%", "50.00%", "50.0%"),
        ("NUMBER OF MOTORCYCLE FATALITIES", "0", "1", "NaN"),
        ("PERCENT OF MOTORCYCLE FATALITIES", "0.00%", "50.00%", "50.0%"),
        ("NUMBER OF BICYCLE FATALITIES", "0", "0", "NaN"),
        ("PERCENT OF BICYCLE FATALITIES", "0.00%", "0.00%", "0.0%"),
    ],
    "trains": [
        ("NUMBER OF TRAIN CRASHES", "0", "1", "NaN"),
        ("PERCENT OF TRAIN CRASHES", "0.00%", "50.00%", "50.0%"),
        ("NUMBER OF TRAIN FATALITIES", "0", "2", "NaN"),
        ("PERCENT OF TRAIN FATALITIES", "0.00%", "100.00%", "100.0%"),
        ("NUMBER OF TRAIN INJURIES", "0", "0", "NaN"),
        ("PERCENT OF TRAIN INJURIES", "NaN", "0.00%", "NaN"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_printed_section(spark, name):
    years = [dict(year=y) for y in YEARS]
    w = warehouse(spark, crash=CRASHES, person=PERSONS, drivers=years, unit_cost=years)
    rows = R.section(w, YEARS, name).orderBy("level", "row_no").collect()
    for level in ("parish", "state"):
        assert [(r.label, r.y2022, r.y2023, r.change) for r in rows if r.level == level] == EXPECTED[name]


def test_name_under_two_codes_is_added_up(spark):
    crash = [
        dict(crash_id=1, crash_year=2023, severity_code="100", young_driver=True, predicted_alcohol=True, cmv_severity_code="100"),
        dict(crash_id=2, crash_year=2023, severity_code="100", parish_code=None, cmv_severity_code="100"),
        dict(crash_id=3, crash_year=2023, severity_code="100", parish_code=None),
        dict(crash_id=4, crash_year=2023, severity_code="100", parish_code=None, train_involved=True),
    ]
    person = [dict(person_id=i, crash_id=i, person_year=2023, injury_code="100", body_type_code="600") for i in (1, 2, 3, 4)]
    w = warehouse(spark, crash=crash, person=person, drivers=[dict(year=2023)], unit_cost=[dict(year=2023)])
    got = {r.row_no: r.y2023 for name in ("crashes", "casualties", "alcohol", "trains", "cmv")
           for r in R.section(w, YEARS, name).collect() if r.level == "parish"}
    assert (got[5], got[6], got[7]) == ("4", "1", "25.00%")
    assert (got[15], got[16]) == ("4", "400.0")
    assert (got[26], got[27]) == ("1", "25.00%")
    assert (got[45], got[47], got[48]) == ("4", "1", "25.00%")
    assert got[52] == "2"


def test_a_crash_under_a_strange_code_keeps_the_denominators_of_its_name(spark):
    parishes = [dict(parish_code=1, parish_name="Alpha"), dict(parish_code=2, parish_name="Beta")]
    drivers = [dict(year=2023, parish_code=1, licensed_drivers=1000), dict(year=2023, parish_code=2, licensed_drivers=1_000_000)]
    fatal = dict(crash_year=2023, severity_code="100")
    crash = [dict(crash_id=1, cmv_severity_code="100", **fatal), dict(crash_id=2, parish_code=2, cmv_severity_code="100", **fatal)]
    crash += [dict(crash_id=i, parish_code=2, parish_name="Beta", **fatal) for i in range(3, 101)]
    person = [dict(person_id=i, crash_id=c, person_year=2023, injury_code="100") for i, c in enumerate((1, 1, 2))]
    w = warehouse(spark, crash=crash, person=person, parish=parishes, drivers=drivers, unit_cost=[dict(year=2023)])
    rate = {r.parish_name: r.per_100k for r in M.casualty_rates(w, (2023, 2023), M.NAME).collect()}
    share = {r.parish_name: (r.cmv_crashes, float(r.cmv_pct)) for r in M.cmv_crashes(w, (2023, 2023), M.NAME).collect()}
    assert rate == {"Alpha": 300.0}
    assert share == {"Alpha": (2, 100.0)}


def test_section_of_one_person_aggregate_filters_its_scan(spark, sf0001):
    inputs = MeasureInputs(load_warehouse(spark, sf0001), YEARS)
    assert set(inputs.materialized(["drivers", "killed"])._frames) == {"drivers", "killed"}
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        inputs.killed.explain("formatted")
    pushed = [line for line in printed.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(injury_status_code,100)" in line for line in pushed)

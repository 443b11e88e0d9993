"""The shared person-crash aggregates are the same whether each is planned
on its own or read from the one-pass cube the report writes."""

import pytest

from builders import warehouse
from compare import multiset
from roadmetrics.plans.inputs import MeasureInputs
from roadmetrics.sources.warehouse import load_warehouse

PARTS = ("person_counts", "casualty_counts", "killed", "vehicles", "train_crashes")


def assert_parts_agree(w, years):
    lazy = MeasureInputs(w, years)
    written = MeasureInputs(w, years).materialized(PARTS)
    for name in PARTS:
        a, b = getattr(lazy, name), getattr(written, name)
        assert a.columns == b.columns, name
        assert multiset(a.collect()) == multiset(b.collect()), name


def test_cube_parts_match_narrow_plans(spark, sf001):
    assert_parts_agree(load_warehouse(spark, sf001), (2019, 2023))


@pytest.mark.parametrize("years", [(1999, 2001), (2000, 2000)])
def test_cube_parts_on_awkward_rows(spark, years):
    w = warehouse(
        spark,
        crash=[
            dict(crash_id=1, parish_code=1),
            dict(crash_id=2, parish_code=2, parish_name="Beta"),
            dict(crash_id=3, parish_code=None, parish_name=None),
            dict(crash_id=4, parish_code=-1, parish_name="UNKNOWN", crash_year=2001),
            dict(crash_id=5, crash_year=2002),
            dict(crash_id=6, crash_year=2000, parish_code=2, parish_name="Beta"),
            dict(crash_id=7, crash_year=2000),
        ],
        person=[
            # One person killed with two rows: a passenger row and an unbelted driver row.
            dict(person_id=10, crash_id=1, injury_code="100", person_type_code="002", vehicle_id=7),
            dict(person_id=10, crash_id=1, injury_code="100", person_type_code="001", unrestrained=True,
                 vehicle_id=8),
            # The same person killed again in another parish counts once there and once statewide.
            dict(person_id=10, crash_id=2, injury_code="100", person_type_code="001", unrestrained=None,
                 vehicle_id=7),
            dict(person_id=11, crash_id=3, injury_code="100", person_type_code=None, vehicle_id=None),
            dict(person_id=12, crash_id=3, injury_code=None, person_type_code="1", vehicle_id=9),
            dict(person_id=13, crash_id=4, injury_code="101", body_type_code=None, vehicle_id=9),
            dict(person_id=14, crash_id=99, injury_code="100"),
            # Person years one off their crash's year, on both sides of the range.
            dict(person_id=15, crash_id=5, person_year=2001, injury_code="100", vehicle_id=20),
            dict(person_id=16, crash_id=6, person_year=1998, injury_code="102", body_type_code="600"),
            dict(person_id=17, crash_id=6, person_year=2000, injury_code="104", body_type_code=None),
            dict(person_id=18, crash_id=7, person_year=2000, injury_code="100", body_type_code="600"),
        ],
    )
    assert_parts_agree(w, years)

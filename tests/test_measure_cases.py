"""Hand-worked cases for the measures' non-obvious rules."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from builders import warehouse
from roadmetrics.plans import measures as M

Y = (1999, 2001)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pdo_of_unknown_parish_dropped_for_parish_only(spark):
    w = warehouse(spark, crash=[
        dict(crash_id=1, parish_code=-1, parish_name="UNKNOWN", severity_code="104"),
        dict(crash_id=2, parish_code=-1, parish_name="UNKNOWN", severity_code="100"),
    ])
    assert rows(M.crashes(w, Y, M.PARISH), "crash_type", "crashes") == [("Fatal", 1)]
    assert rows(M.crashes(w, Y, M.STATE), "crash_type", "crashes") == [("Fatal", 1), ("PDO", 1)]


def test_vehicle_in_two_parishes_counts_once_in_each_and_once_for_state(spark):
    w = warehouse(
        spark,
        crash=[dict(crash_id=1, parish_code=1), dict(crash_id=2, parish_code=2, parish_name="Beta")],
        person=[dict(person_id=1, crash_id=1, vehicle_id=9), dict(person_id=2, crash_id=2, vehicle_id=9)],
        drivers=[dict(parish_code=1), dict(parish_code=2)],
        parish=[dict(parish_code=1, parish_name="Alpha"), dict(parish_code=2, parish_name="Beta")],
    )
    parish = M.cost_components(w, Y, M.PARISH)
    assert rows(parish, "parish_code", "vehicles") == [(1, 1), (2, 1)]
    assert rows(M.cost_components(w, Y, M.STATE), "vehicles") == [(1,)]


def test_shares_round_half_up_in_decimal_and_half_even_in_floats(spark):
    crash = [dict(crash_id=i, severity_code="100", young_driver=(i == 0), predicted_alcohol=(i == 0))
             for i in range(32)]
    w = warehouse(spark, crash=crash)
    assert rows(M.crashes(w, Y, M.PARISH), "young_pct") == [(Decimal("3.13"),)]
    assert rows(M.alcohol_shares(w, Y, M.PARISH), "alcohol_pct") == [(3.12,)]


def test_casualties_use_person_year_and_road_users_crash_year(spark):
    w = warehouse(
        spark,
        crash=[dict(crash_id=1, crash_year=1999)],
        person=[dict(person_id=1, crash_id=1, person_year=2000, injury_code="100", person_type_code="200")],
    )
    cas = M.casualties(w, Y, M.PARISH).filter("injury_status = 'Fatalities'")
    assert rows(cas, "year", "persons") == [(2000, 1)]
    assert rows(M.road_users(w, Y, M.PARISH), "year", "pedestrian_deaths") == [(1999, 1)]


def test_injuries_group_opens_with_zero_for_uninjured_only(spark):
    w = warehouse(spark, crash=[dict(crash_id=1)], person=[dict(person_id=1, crash_id=1, injury_code="104")])
    assert rows(M.casualties(w, Y, M.PARISH), "injury_status", "persons") == [("Injuries", 0)]


def test_orphan_person_not_counted_statewide(spark):
    w = warehouse(spark, crash=[dict(crash_id=1)], person=[dict(person_id=1, crash_id=99, injury_code="100")])
    assert M.casualties(w, Y, M.STATE).count() == 0


def test_all_null_young_flags_give_null_count_and_share(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, young_driver=None), dict(crash_id=2, young_driver=None)])
    assert rows(M.crashes(w, Y, M.PARISH), "crashes", "young_crashes", "young_pct") == [(2, None, None)]


def test_train_shares_without_deaths_and_injuries(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, train_involved=True)],
                  person=[dict(person_id=1, crash_id=1, injury_code="104", body_type_code="001")])
    r = M.trains(w, Y, M.PARISH).collect()[0]
    assert (r.train_crashes, r.train_death_pct, r.train_injury_pct) == (0, Decimal("0.00"), None)


def test_cmv_fatal_without_denominator_keeps_null_share(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, severity_code="104", cmv_severity_code="100", crash_count=2)])
    assert rows(M.cmv_crashes(w, Y, M.PARISH), "crash_type", "cmv_crashes", "cmv_pct") == [("Fatal", 2, None)]


def test_cmv_injury_without_denominator_is_dropped(spark):
    w = warehouse(spark, crash=[dict(crash_id=1, severity_code="104", cmv_severity_code="101")])
    assert M.cmv_crashes(w, Y, M.PARISH).count() == 0


def test_cost_formula_millions_and_per_driver(spark):
    person = [dict(person_id=1, crash_id=1, injury_code="100", vehicle_id=1),
              dict(person_id=2, crash_id=1, injury_code="101", vehicle_id=1),
              dict(person_id=3, crash_id=1, injury_code="102", vehicle_id=2),
              *[dict(person_id=4 + i, crash_id=1, injury_code="104", vehicle_id=2) for i in range(3)]]
    w = warehouse(spark, crash=[dict(crash_id=1)], person=person)
    assert rows(M.costs(w, Y, M.PARISH), "cost_millions", "cost_per_driver") == [
        (Decimal("1.64"), Decimal("1636"))
    ]


def test_alcohol_young_share_uses_young_crashes(spark):
    crash = [dict(crash_id=i, severity_code="100", young_driver=i < 4, predicted_alcohol=i in (0, 4, 5))
             for i in range(10)]
    w = warehouse(spark, crash=crash)
    assert rows(M.alcohol_shares(w, Y, M.PARISH), "alcohol_pct", "young_alcohol_pct") == [(30.0, 25.0)]


def test_dwi_young_ages_inclusive_and_null_age_in_total(spark):
    arrests = [dict(age=a) for a in (14, 15, 24, 25, None)]
    w = warehouse(spark, arrests=arrests)
    assert rows(M.dwi_arrests(w, Y, M.PARISH), "young_arrests", "arrests", "young_pct") == [
        (2, 5, Decimal("40.00"))
    ]


def test_arrest_names_match_exactly(spark):
    w = warehouse(spark, arrests=[dict(parish_name="ALPHA")])
    assert rows(M.dwi_arrests(w, Y, M.PARISH), "parish_name") == [("ALPHA",)]
    assert rows(M.dwi_arrests(w, Y, M.STATE), "arrests") == [(1,)]


def test_repeated_unit_cost_year_fails_clearly(spark):
    w = warehouse(spark, crash=[dict(crash_id=1)], person=[dict(person_id=1, crash_id=1)],
                  unit_cost=[dict(year=2000), dict(year=2000)])
    with pytest.raises(PySparkException, match="unit cost year 2000 appears 2 times"):
        M.costs(w, Y, M.PARISH).collect()


def test_zero_drivers_give_null_shares_rates_and_per_driver_cost(spark):
    w = warehouse(spark, crash=[dict(crash_id=1)],
                  person=[dict(person_id=1, crash_id=1, injury_code="100")],
                  drivers=[dict(year=2000, licensed_drivers=0, youth_licensed_drivers=0)])
    assert rows(M.licensed_drivers(w, Y, M.PARISH), "young_pct") == [(None,)]
    assert rows(M.casualty_rates(w, Y, M.PARISH), "per_100k") == [(None,)]
    assert rows(M.costs(w, Y, M.PARISH), "cost_per_driver") == [(None,)]


def test_one_year_range_works_for_measures(spark):
    w = warehouse(spark, crash=[dict(crash_id=1)])
    assert M.crashes(w, (2000, 2000), M.STATE).count() == 1

"""Small conformed warehouses built row by row for unit tests."""

from __future__ import annotations

from decimal import Decimal

from roadmetrics.sources.loads import conformed_schema
from roadmetrics.sources.warehouse import Warehouse

DEFAULTS = {
    "crash": dict(crash_year=2000, parish_code=1, parish_name="Alpha", severity_code="104", cmv_severity_code=None,
                  young_driver=False, predicted_alcohol=False, train_involved=False, crash_count=1),
    "person": dict(person_year=2000, vehicle_id=None, injury_code="104", person_type_code="001",
                   body_type_code="001", unrestrained=False),
    "driver_population": dict(year=2000, parish_code=1, licensed_drivers=1000, youth_licensed_drivers=100),
    "unit_cost": dict(fatality_cost=Decimal("1500000.00"), injury_cost=Decimal("60000.00"),
                      no_injury_cost=Decimal("500.00"), vehicle_cost=Decimal("7000.00")),
    "dwi_arrest": dict(year=2000, parish_name="Alpha", age=30, dwi_code="2"),
}


def frame(spark, name, rows):
    schema = conformed_schema(name)
    base = DEFAULTS.get(name, {})
    full = []
    for r in rows:
        merged = {**base, **r}
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def warehouse(spark, crash=(), person=(), drivers=None, parish=None, unit_cost=None, arrests=()):
    """A warehouse of the given rows; by default one parish 'Alpha' (code 1)
    with 1,000 drivers in 2000 and unit costs for 1999-2001."""
    if drivers is None:
        drivers = [dict(year=y) for y in (1999, 2000, 2001)]
    if parish is None:
        parish = [dict(parish_code=1, parish_name="Alpha")]
    if unit_cost is None:
        unit_cost = [dict(year=y) for y in (1999, 2000, 2001)]
    return Warehouse(
        crash=frame(spark, "crash", crash),
        person=frame(spark, "person", person),
        driver_population=frame(spark, "driver_population", drivers),
        parish=frame(spark, "parish", parish),
        unit_cost=frame(spark, "unit_cost", unit_cost),
        dwi_arrest=frame(spark, "dwi_arrest", arrests),
    )

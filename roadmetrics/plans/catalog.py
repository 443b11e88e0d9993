"""The report layout: every metric row with its label, kind, source measure
and fill rule, plus the banner, spacer and header rows of the 58-row grid.

Kinds: ``n`` count, ``r`` rate, ``$`` currency (these change relatively,
after truncating both years to whole numbers) and ``%`` percentage (changes
in points).

Fill rules say what a year shows when the area has no value: ``fill`` is the
value used when the measure has no row for the area and year (None: stay
missing); ``fill_nulls`` also replaces a NULL value in an existing row.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    row_no: int
    label: str
    kind: str
    source: str
    category: str | None
    column: str
    fill: float | None
    fill_nulls: bool


# Report labels, banners and their grid positions, as printed on each page.
_ROWS = [
    # row, label, kind, source, category, column, fill, fill NULL cells
    (1, "LICENSED DRIVER POPULATION", "n", "drivers", None, "drivers", None, False),
    (2, "LICENSED DRIVER POPULATION OF AGES 15-24", "n", "drivers", None, "young_drivers", None, False),
    (3, "PERCENT OF 15-24 YEAR OLD DRIVERS", "%", "drivers", None, "young_pct", None, False),
    (5, "NUMBER OF FATAL CRASHES", "n", "crashes", "Fatal", "crashes", 0, True),
    (6, "NUMBER OF FATAL CRASHES INVOLVING DRIVERS OF AGES 15-24", "n", "crashes", "Fatal", "young_crashes", 0, True),
    (7, "PERCENT OF FATAL CRASHES INVOLVING DRIVERS OF AGES 15-24", "%", "crashes", "Fatal", "young_pct", None, False),
    (9, "NUMBER OF INJURY CRASHES", "n", "crashes", "Injury", "crashes", 0, True),
    (10, "NUMBER OF INJURY CRASHES INVOLVING DRIVERS OF AGES 15-24", "n", "crashes", "Injury", "young_crashes", 0, True),
    (11, "PERCENT OF INJURY CRASHES INVOLVING DRIVERS OF AGES 15-24", "%", "crashes", "Injury", "young_pct", None, False),
    (13, "NUMBER OF PDO CRASHES", "n", "crashes", "PDO", "crashes", 0, True),
    (15, "NUMBER OF FATALITIES", "n", "casualties", "Fatalities", "persons", 0, True),
    (16, "NUMBER OF FATALITIES PER 100,000 LICENSED DRIVERS", "r", "casualties", "Fatalities", "per_100k", 0, True),
    (18, "NUMBER OF INJURIES", "n", "casualties", "Injuries", "persons", 0, True),
    (19, "NUMBER OF INJURIES PER 100,000 LICENSED DRIVERS", "r", "casualties", "Injuries", "per_100k", 0, True),
    (21, "PERCENT OF DRIVERS KILLED NOT WEARING SAFETY BELT", "%", "belt", None, "unrestrained_pct", 0, True),
    (23, "TOTAL ESTIMATED COSTS OF TRAFFIC CRASHES (IN $1,000,000)", "$", "costs", None, "cost_millions", 0, True),
    (24, "ESTIMATED COSTS OF TRAFFIC CRASHES PER LICENSED DRIVER", "$", "costs", None, "cost_per_driver", 0, True),
    (26, "NUMBER OF ALCOHOL-RELATED FATALITY CRASHES", "n", "alcohol", "Fatal", "alcohol_crashes", 0, True),
    (27, "PERCENT OF ALCOHOL-RELATED FATALITY CRASHES", "%", "alcohol", "Fatal", "alcohol_pct", 0, True),
    (28, "NUMBER OF ALCOHOL-RELATED INJURY CRASHES", "n", "alcohol", "Injury", "alcohol_crashes", 0, True),
    (29, "PERCENT OF ALCOHOL-RELATED INJURY CRASHES", "%", "alcohol", "Injury", "alcohol_pct", 0, True),
    (30, "NUMBER OF ALCOHOL-RELATED FATALITY CRASHES INVOLVING DRIVERS AGES 15-24", "n", "alcohol", "Fatal", "young_alcohol_crashes", 0, True),
    (31, "PERCENT OF ALCOHOL-RELATED FATALITY CRASHES INVOLVING DRIVERS AGES 15-24", "%", "alcohol", "Fatal", "young_alcohol_pct", 0, True),
    (32, "NUMBER OF ALCOHOL-RELATED INJURY CRASHES INVOLVING DRIVERS AGES 15-24", "n", "alcohol", "Injury", "young_alcohol_crashes", 0, True),
    (33, "PERCENT OF ALCOHOL-RELATED INJURY CRASHES INVOLVING DRIVERS AGES 15-24", "%", "alcohol", "Injury", "young_alcohol_pct", 0, True),
    (34, "NUMBER OF DWI ARRESTS INVOLVING DRIVERS AGES 15-24", "n", "dwi", None, "young_arrests", 0, True),
    (35, "NUMBER OF DWI ARRESTS INVOLVING ALL DRIVERS", "n", "dwi", None, "arrests", 0, True),
    (36, "PERCENT OF DWI ARRESTS INVOLVING DRIVERS AGES 15-24", "%", "dwi", None, "young_pct", 0, True),
    (38, "NUMBER OF PEDESTRIAN FATALITIES", "n", "road_users", None, "pedestrian_deaths", 0, True),
    (39, "PERCENT OF PEDESTRIAN FATALITIES", "%", "road_users", None, "pedestrian_pct", 0, True),
    (40, "NUMBER OF MOTORCYCLE FATALITIES", "n", "road_users", None, "motorcycle_deaths", 0, True),
    (41, "PERCENT OF MOTORCYCLE FATALITIES", "%", "road_users", None, "motorcycle_pct", 0, True),
    (42, "NUMBER OF BICYCLE FATALITIES", "n", "road_users", None, "bicycle_deaths", 0, True),
    (43, "PERCENT OF BICYCLE FATALITIES", "%", "road_users", None, "bicycle_pct", 0, True),
    (45, "NUMBER OF TRAIN CRASHES", "n", "trains", None, "train_crashes", 0, False),
    (46, "PERCENT OF TRAIN CRASHES", "%", "trains", None, "train_crash_pct", 0, False),
    (47, "NUMBER OF TRAIN FATALITIES", "n", "trains", None, "train_deaths", 0, False),
    (48, "PERCENT OF TRAIN FATALITIES", "%", "trains", None, "train_death_pct", 0, False),
    (49, "NUMBER OF TRAIN INJURIES", "n", "trains", None, "train_injuries", 0, False),
    (50, "PERCENT OF TRAIN INJURIES", "%", "trains", None, "train_injury_pct", 0, False),
    (52, "NUMBER OF CMV FATAL CRASHES", "n", "cmv", "Fatal", "cmv_crashes", 0, False),
    (53, "PERCENT OF CMV FATAL CRASHES", "%", "cmv", "Fatal", "cmv_pct", 0, False),
    (54, "NUMBER OF CMV INJURY CRASHES", "n", "cmv", "Injury", "cmv_crashes", 0, False),
    (55, "PERCENT OF CMV INJURY CRASHES", "%", "cmv", "Injury", "cmv_pct", 0, False),
    (56, "NUMBER OF CMV PDO CRASHES", "n", "cmv", "PDO", "cmv_crashes", 0, False),
    (57, "PERCENT OF CMV PDO CRASHES", "%", "cmv", "PDO", "cmv_pct", 0, False),
]

METRICS: tuple[Metric, ...] = tuple(Metric(*r) for r in _ROWS)

# Section banners and blank spacer rows of the grid, by row number.
BANNERS = {
    4: "FATAL INJURY AND PROPERTY DAMAGE ONLY (PDO) CRASHES",
    14: "FATALITIES AND INJURIES",
    20: "SAFETY BELT/HARNESS USE",
    22: "COST ESTIMATES",
    25: "ALCOHOL-RELATED CRASHES",
    37: "PEDESTRIAN, MOTORCYCLE AND BICYCLE FATALITIES",
    44: "TRAINS",
    51: "COMMERCIAL MOTOR VEHICLES (CMV)",
}
SPACERS = (8, 12, 17)
GRID_ROWS = 58

# Which metric sources make up each report section, in page order.
SECTIONS = {
    "licensed_drivers": ("drivers",),
    "crashes": ("crashes",),
    "casualties": ("casualties",),
    "safety_belt": ("belt",),
    "costs": ("costs",),
    "alcohol": ("alcohol",),
    "dwi_arrests": ("dwi",),
    "road_users": ("road_users",),
    "trains": ("trains",),
    "cmv": ("cmv",),
}


def metrics_of(sources) -> tuple[Metric, ...]:
    """The metrics fed by the given sources, in row order."""
    wanted = set(sources)
    return tuple(m for m in METRICS if m.source in wanted)

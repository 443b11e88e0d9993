"""Column expressions shared by the measures and the report: code classes,
shares, rates, money and the display formats. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash and CMV severity codes: 100 fatal; 101, 102, 103 injury (serious,
# minor, possible); 104 property damage only.
FATAL_CODES = ("100",)
INJURY_CODES = ("101", "102", "103")
PDO_CODES = ("104",)
SEVERITY_CODES = ("100", "101", "102", "103", "104")

# Person injury status codes: 100 killed; 101-103 injured; 104 no apparent injury.
KILLED = "100"
INJURED = ("101", "102", "103")
UNINJURED = "104"

# Person type codes: 001 driver, 002 passenger, 100 cyclist, 200 pedestrian,
# 300 other occupant.
DRIVER = "001"
CYCLIST = "100"
PEDESTRIAN = "200"
PERSON_TYPES = ("001", "002", "100", "200", "300")

# Vehicle body types: 300 and 301 motorcycle, 600 train.
MOTORCYCLE_BODIES = ("300", "301")
TRAIN_BODY = "600"

# Arrest charge codes counted as driving while intoxicated, and all known codes.
DWI_CODES = ("2", "3")
ARREST_CODES = ("1", "2", "3", "4")

# Ages counted as young drivers, inclusive.
YOUNG_AGES = (15, 24)

CRASH_CLASSES = ("Fatal", "Injury", "PDO")


def crash_class(code: Column | str, other: str | None = None) -> Column:
    """Class of a severity code: 'Fatal', 'Injury', 'PDO', else ``other``.

    Codes are compared as exact strings; any other value or NULL gets
    ``other`` (NULL by default, so it belongs to no class)."""
    if isinstance(code, str):
        otherwise = "NULL" if other is None else f"'{other}'"
        return F.expr(
            f"CASE WHEN `{code}` IN ({_sql_list(FATAL_CODES)}) THEN 'Fatal' "
            f"WHEN `{code}` IN ({_sql_list(INJURY_CODES)}) THEN 'Injury' "
            f"WHEN `{code}` IN ({_sql_list(PDO_CODES)}) THEN 'PDO' ELSE {otherwise} END"
        )
    c = code
    expr = (
        F.when(c.isin(*FATAL_CODES), F.lit("Fatal"))
        .when(c.isin(*INJURY_CODES), F.lit("Injury"))
        .when(c.isin(*PDO_CODES), F.lit("PDO"))
    )
    return expr.otherwise(F.lit(other)) if other is not None else expr


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false); 0 for an empty match."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def percent(n: Column | str, d: Column | str) -> Column:
    """``100 n / d`` in exact decimal arithmetic, half up to 2 places.

    NULL when ``d`` is 0 or NULL."""
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(
            f"CAST(try_divide(CAST(`{n}` AS DECIMAL(20,0)) * 100, CAST(`{d}` AS DECIMAL(20,0))) AS DECIMAL(10,2))"
        )
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    return F.try_divide(n.cast("decimal(20,0)") * F.lit(100), d.cast("decimal(20,0)")).cast("decimal(10,2)")


def float_percent(n: Column | str, d: Column | str) -> Column:
    """``n / d * 100`` as a double, rounded half to even at 2 places.

    The rounding is that of a floating-point array library: ``rint(x * 100) / 100``.
    NULL when ``d`` is 0 or NULL."""
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(f"rint(try_divide(CAST(`{n}` AS DOUBLE), CAST(`{d}` AS DOUBLE)) * 100 * 100) / 100")
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    return F.rint(F.try_divide(n.cast("double"), d.cast("double")) * 100 * 100) / 100


def rate(n: Column | str, population: Column | str, per: int = 100_000) -> Column:
    """Count per ``per`` people as a double, rounded half to even at 1 place.

    NULL when the population is 0 or NULL."""
    if isinstance(n, str) and isinstance(population, str):
        return F.expr(f"rint(try_divide(CAST(`{n}` AS DOUBLE), CAST(`{population}` AS DOUBLE)) * {per} * 10) / 10")
    n = F.col(n) if isinstance(n, str) else n
    p = F.col(population) if isinstance(population, str) else population
    return F.rint(F.try_divide(n.cast("double"), p.cast("double")) * per * 10) / 10


def py_round(x: Column, places: int = 2) -> Column:
    """Rounds a double the way Python's ``round`` does: half to even on the
    exact binary value, returning the nearest double of the result."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")


def relative_change(old: Column, new: Column, truncate: bool = True) -> Column:
    """``(new - old) / old * 100`` rounded to 2 places as Python rounds.

    With ``truncate`` both values are first cut to whole numbers toward zero,
    so 12.9 -> 13.1 is 8.33 and an old value below 1 gives NULL. NULL when
    either value is missing or the (truncated) old value is 0."""
    if truncate:
        old = _trunc(old)
        new = _trunc(new)
    ratio = F.try_divide((new - old).cast("double"), old.cast("double")) * 100
    return py_round(ratio, 2)


def _trunc(x: Column) -> Column:
    """Whole part of a number, toward zero, as a long."""
    return x.cast("double").cast("long")


def point_change(old: Column, new: Column) -> Column:
    """``new - old`` in percentage points; NULL when either is missing."""
    return (new.cast("decimal(12,2)") - old.cast("decimal(12,2)")).cast("decimal(12,2)")


def format_percent(x: Column) -> Column:
    """12.5 -> '12.50%'; NULL stays NULL."""
    return F.concat(x.cast("decimal(12,2)").cast("string"), F.lit("%"))


def parse_percent(text: Column) -> Column:
    """'12.50%' -> 12.50 as decimal(10,2); anything else NULL."""
    return F.regexp_replace(text, "%$", "").try_cast("decimal(10,2)")


def format_count(x: Column, places: int = 0) -> Column:
    """1234567 -> '1,234,567'; with ``places`` 1, 12.34 -> '12.3'."""
    return F.format_number(x.cast("double") if places else x.cast("long"), places)


def format_currency(x: Column) -> Column:
    """1234.5 -> '$1,234.5'; 1234 -> '$1,234.0'; 12.34 -> '$12.34'."""
    return F.concat(F.lit("$"), F.call_function("format_number", x.cast("double"), F.lit("#,##0.0#")))


def format_change(x: Column) -> Column:
    """25 -> '25.0%'; -3.456 -> '-3.46%'; NULL -> 'NaN'.

    The shortest decimal with at least one fractional digit, like Python's
    repr of a value rounded to 2 places."""
    text = F.concat(F.call_function("format_number", x.cast("double"), F.lit("0.0#")), F.lit("%"))
    return F.coalesce(text, F.lit("NaN"))


def each_year(first: int, last: int, name: str = "year") -> Column:
    """A generator of one int row per year from ``first`` to ``last``.

    Selected next to a small frame's columns it repeats each row once per
    year, building a spine without a join."""
    return F.explode(F.sequence(F.lit(int(first)), F.lit(int(last)))).alias(name)


def each_of(values: Iterable[str], name: str) -> Column:
    """A generator of one string row per value (like ``each_year``)."""
    return F.explode(F.array(*[F.lit(v).cast("string") for v in values])).alias(name)

"""Rounding and display rules of the shared expressions."""

import pytest
from pyspark.sql import functions as F

from roadmetrics.functions import expr as X


def one(spark, col, schema="x double, y double", row=(None, None)):
    row = tuple(None if v is None else float(v) for v in row)
    return spark.createDataFrame([row], schema).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("old,new,text", [
    (4, 5, "25.0%"), (12.9, 13.1, "8.33%"), (0.9, 5, "NaN"), (0, 0, "NaN"), (32, 31, "-3.12%"), (None, 3, "NaN"),
])
def test_relative_change_truncates_then_rounds_like_python(spark, old, new, text):
    col = X.format_change(X.relative_change(F.col("x"), F.col("y")))
    assert one(spark, col, row=(old, new)) == text


@pytest.mark.parametrize("old,new,text", [(12.5, 10.0, "-2.5%"), (None, 10.0, "NaN"), (0.15, 0.05, "-0.1%")])
def test_point_change(spark, old, new, text):
    assert one(spark, X.format_change(X.point_change(F.col("x"), F.col("y"))), row=(old, new)) == text


def test_percent_half_up_exact_against_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(n, d) for d in (4000, 16000, 20000, 7, 32) for n in range(0, d + 1, max(1, d // 397))]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", X.percent("n", "d").alias("p"))
    for r in df.collect():
        want = (Decimal(100 * r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.p == want, (r.n, r.d)


def test_float_percent_matches_array_rounding(spark):
    import numpy as np

    pairs = [(n, d) for d in (7, 32, 4000, 16000) for n in range(0, d + 1, max(1, d // 211))]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", X.float_percent("n", "d").alias("p"))
    for r in df.collect():
        assert r.p == float(np.round(r.n / r.d * 100, 2)), (r.n, r.d)


def test_formats(spark):
    assert one(spark, X.format_count(F.col("x")), row=(1234567.0, None)) == "1,234,567"
    assert one(spark, X.format_count(F.col("x"), 1), row=(2545.0, None)) == "2,545.0"
    assert one(spark, X.format_currency(F.col("x")), row=(1234.5, None)) == "$1,234.5"
    assert one(spark, X.format_currency(F.col("x")), row=(1234.0, None)) == "$1,234.0"
    assert one(spark, X.format_currency(F.col("x")), row=(12.34, None)) == "$12.34"
    assert one(spark, X.format_percent(F.col("x")), row=(12.5, None)) == "12.50%"
    assert one(spark, X.format_percent(F.col("x")), row=(None, None)) is None
    assert one(spark, X.parse_percent(F.lit("12.50%")), row=(None, None)) == pytest.approx(12.5)


def test_crash_class_codes_are_exact_strings(spark):
    df = spark.createDataFrame([(c,) for c in ["100", "101", "103", "104", "999", "", None, "1"]], "c string")
    got = [r.k for r in df.select(X.crash_class("c", other="Other").alias("k")).collect()]
    assert got == ["Fatal", "Injury", "Injury", "PDO", "Other", "Other", "Other", "Other"]

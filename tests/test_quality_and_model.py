"""Approximate counts and quantiles against exact answers, the alcohol model's
accuracy, and the reference SQL on the table copy with odd rows."""

import math
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from roadmetrics import jobs
from roadmetrics.plans import model as ML
from roadmetrics.plans import reference_sql, reference_sql_names
from roadmetrics.sources.warehouse import read_raw


def test_approx_distinct_vehicles_within_five_percent(spark, sf001):
    est = {(r.year, r.parish_code): r.vehicles_est for r in jobs.approx_distinct_vehicles(spark, sf001).collect()}
    crash = read_raw(spark, sf001, "fact_crash").filter(F.col("crash_year").between(2019, 2023)).select(
        F.col("crash_pk").alias("crash_sk"), F.col("crash_year").alias("year"), "parish_code"
    )
    person = read_raw(spark, sf001, "fact_person").select("crash_sk", "vehicle_sk")
    exact = (
        person.join(crash, "crash_sk")
        .groupBy("year", "parish_code")
        .agg(F.count_distinct("vehicle_sk").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        got = est[(r.year, r.parish_code)]
        assert (got == 0) if r.n == 0 else abs(got - r.n) <= 0.05 * r.n


def test_age_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.year, r.parish_name): r for r in jobs.approx_arrest_age_quantiles(spark, sf001).collect()}
    a = read_raw(spark, sf001, "fact_dwi_arrest").filter(
        F.col("arrest_year").between(2019, 2023) & F.col("dwi_code").isin("2", "3") & F.col("age").isNotNull()
    ).toPandas()
    for (year, name), grp in a.groupby(["arrest_year", "parish"], dropna=False):
        key = (year, None if isinstance(name, float) and math.isnan(name) else name)
        r = got[key]
        ages = sorted(grp.age)
        n = len(ages)
        assert r.arrests == n
        tol = max(1, int(0.01 * n))
        for q, value in ((0.5, r.median_age), (0.9, r.p90_age)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ages) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.fixture(scope="module")
def crash01(spark, data_root):
    return read_raw(spark, str(data_root / "sf0.1"), "fact_crash")


def test_alcohol_model_ranks_labelled_crashes(spark, crash01):
    model = ML.fit(crash01)
    scores = ML.score(model, crash01)
    assert scores.count() == crash01.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert ML.auc(scores, crash01) >= 0.70


def test_alcohol_model_holds_out_last_year(spark, crash01):
    model = ML.fit(crash01, train_filter=F.col("crash_year") != 2024)
    held = crash01.filter(F.col("crash_year") == 2024)
    assert held.filter(F.col("alcohol_confirmed").isNotNull()).count() >= 200
    assert ML.auc(ML.score(model, held), held) >= 0.65


ODD_SAFE = [n for n in reference_sql_names() if "cost" not in n and n != "parish_year_profile"]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_reference_sql_on_odd_rows(spark, data_root, name):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no table copy with odd rows next to the scale folders")
    assert_same(getattr(jobs, name)(spark, str(odd)), reference_sql(name), str(odd))


def test_costs_fail_on_repeated_unit_cost_year_in_odd_rows(spark, data_root):
    odd = data_root / "odd"
    if not odd.exists():
        pytest.skip("no table copy with odd rows")
    with pytest.raises(Exception, match="appears 2 times"):
        jobs.parish_costs(spark, str(odd)).collect()

"""Each job with reference SQL returns the same rows as that SQL run by DuckDB
over the same Parquet tables."""

import pytest

from compare import assert_same
from roadmetrics import jobs
from roadmetrics.plans import reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001)

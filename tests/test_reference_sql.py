"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from clickpulse.plans.catalog import JOBS, reference_sql
from tests.oracle import assert_same

WITH_SQL = sorted(n for n in JOBS if reference_sql(n))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(JOBS[name](spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))

"""Compare each job with its SQL equivalent on sample, edge-case and empty tables."""

import pytest

from stockwatt.catalog import get_jobs, get_sql_statements
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(get_sql_statements())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(get_jobs()[name](spark, sample_folder), name, sample_folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, as_if_large, odd_folder, name
):
    assert_matches_sql(get_jobs()[name](spark, odd_folder), name, odd_folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(get_jobs()[name](spark, empty_folder), name, empty_folder)

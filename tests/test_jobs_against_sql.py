"""Compare each job that can be expressed in SQL against its reference query."""

import pytest

from gridtally.jobs import JOBS
from tests.comparing import assert_matches_sql, sql_path

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_path(job).exists()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), JOBS[name], small_data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_data, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, odd_data), JOBS[name], odd_data)

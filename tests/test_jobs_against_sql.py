"""Test each job against its equivalent SQL query, where one exists."""

import pytest

from epispark.plans.catalog import JOBS, equivalent_sql
from epispark.session import session_settings
from tests.comparison import assert_matches_sql
from tests.running import LARGE_SCALE_CONF, run_selected_jobs

JOBS_WITH_SQL = [name for name in JOBS if equivalent_sql(name)]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, job):
    assert_matches_sql(sample_results[job].result(), job, sample_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_conf(
    awkward_results, awkward_dir, job
):
    result = awkward_results[job].result()
    assert result.num_rows > 0
    assert_matches_sql(result, job, awkward_dir)

"""Tests for job behavior on empty input tables."""

import pytest

from epispark.plans.catalog import JOBS
from tests.running import run_selected_jobs
from tests.tables import write_tables

# Expected row counts for jobs that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "surveillance_run": 1,
    "quality_checks_run": 9,
    "analysis_reports_run": 13,
    "quality_report_run": 1,
    "infer_case_file_types": 22,
    "validation_suite": 18,
    "constraint_audit": 30,
    "missingness_report": 39,
    "completeness_before_after": 25,
    "case_completeness_overview": 1,
    "key_field_completeness": 7,
    "most_missing_fields": 10,
    "cleaning_dry_run": 14,
    "age_sex_chi_square": 1,
}
EXPECTED_ERRORS = {
    "extract_raw_tables": ValueError,
    "profile_raw_files": FileNotFoundError,
    "load_sender_files": FileNotFoundError,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", [name for name in JOBS if name not in EXPECTED_ERRORS])
def test_empty_input_returns_expected_row_count(empty_results, job):
    assert empty_results[job].result().num_rows == FIXED_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize("job", EXPECTED_ERRORS)
def test_raw_file_jobs_raise_on_empty_input(spark, empty_dir, job):
    with pytest.raises(EXPECTED_ERRORS[job]):
        JOBS[job](spark, empty_dir)

"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from epispark.plans.catalog import JOBS
from epispark.schemas import CASES
from epispark.sources.arrivals import Arrivals
from epispark.sources.feeds import read_feed


@pytest.fixture
def plan(spark, sample_dir, capsys, at_scale):
    def explain(job: str) -> str:
        JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_report_on_cleaned_cases_prunes_unused_columns(plan):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan("outbreak_case_clustering")
    )
    columns = re.findall(r"(\w+):", schema)
    assert columns == [
        "row_no",
        "case_id",
        "disease_name",
        "jurisdiction_id",
        "outbreak_associated",
    ]


def test_partial_deduplication_runs_before_shuffle(plan):
    plan_text = plan("disease_year_counts")
    assert "row_number(), 1, Partial" in plan_text and count_shuffles(plan_text) == 2


def test_partial_top_n_limit_runs_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("top_spreading_cases")


def test_cases_are_shuffled_once_for_deduplication_and_join(plan):
    """The other three shuffles deduplicate contacts, count contacts per case and compute the final aggregate."""
    assert count_shuffles(plan("tracing_coverage")) == 4


def test_row_check_predicates_are_pushed_down(plan):
    plan_text = plan("icu_without_hospitalization")
    assert "EqualTo(icu_admission,Y)" in plan_text and count_shuffles(plan_text) == 0


def test_multi_column_completeness_uses_single_scan(plan):
    assert plan("key_field_completeness").count("ReadSchema") == 1


def test_batch_filter_is_pushed_down_for_data_skipping(spark, sample_dir, capsys):
    Arrivals(read_feed(spark, sample_dir, CASES)).between(0, 10**15).explain(
        "formatted"
    )
    assert "GreaterThan(received_at" in capsys.readouterr().out

"""Test operator parameters and edge cases on datasets small enough to verify by hand."""

from datetime import date

import pytest

from epispark.functions.dates import lenient_date
from epispark.operators import (
    case_counts,
    completeness,
    investigations,
    outbreaks,
    validation,
)
from epispark.operators.cleaning import clean
from epispark.operators.sampling import stratified_sample
from epispark.operators.shapes import literal_table
from epispark.schemas import CASES
from tests.comparison import assert_same_rows
from tests.tables import create_feed_df, make_weekly_cases

MONDAY = date(2024, 1, 8)


@pytest.fixture
def cases(spark):
    return lambda rows: clean(create_feed_df(spark, CASES, rows), CASES)


def make_second_week_cases(counts_by_year: dict[int, int]) -> list[dict]:
    return [
        row
        for year, n in counts_by_year.items()
        for row in make_weekly_cases([n], date.fromisocalendar(year, 2, 1))
    ]


def test_cleaning_tolerates_missing_columns(spark):
    cleaned_df = clean(
        literal_table(
            spark, [(1, "A", "x")], "row_no bigint, case_id string, sex string"
        ),
        CASES,
    )
    assert cleaned_df.first().asDict() == {
        "row_no": 1,
        "case_id": "A",
        "sex": "U",
        "date_parse_errors": 0,
        "dq_flags": "",
    }


def test_cleaning_is_idempotent(spark, awkward):
    cleaned_df = clean(create_feed_df(spark, CASES, awkward["cases"]), CASES)
    assert_same_rows(
        clean(cleaned_df, CASES).drop("date_parse_errors"),
        cleaned_df.drop("date_parse_errors"),
    )


def test_cleaning_supports_lenient_date_parsing(spark):
    cleaned_row = clean(
        create_feed_df(spark, CASES, [{"report_date": "01/01/2022"}]),
        CASES,
        lenient_date,
    ).first()
    assert (
        cleaned_row.report_date,
        cleaned_row.epi_week_label,
        cleaned_row.date_parse_errors,
    ) == (date(2022, 1, 1), "2021-W52", 0)


def test_week_over_week_change_skips_gaps_unless_filled(cases):
    cases_df = cases(make_weekly_cases([4, 0, 5], MONDAY))
    columns = ["epi_week_num", "case_count", "wow_change", "wow_pct_change"]
    assert_same_rows(
        case_counts.weekly_summary(cases_df).select(columns),
        [(2, 4, None, None), (4, 5, 1, 25.0)],
    )
    assert_same_rows(
        case_counts.weekly_summary(cases_df, fill_gaps=True).select(columns),
        [(2, 4, None, None), (3, 0, -4, -100.0), (4, 5, 5, None)],
    )


def test_epidemic_curve_ranks_only_requested_diseases(cases):
    rows = [
        row
        for name, n in {"A": 9, "B": 2, "C": 2}.items()
        for row in make_weekly_cases([n], MONDAY, disease_name=name)
    ]
    curve_df = case_counts.epidemic_curve(
        case_counts.weekly_summary(cases(rows)), ["C", "B"], top=1
    )
    assert_same_rows(curve_df, [("B", 1, 2024, 2, 0, 2)])


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (2024, 9, 5.3, 8.8, 10.5, "ALERT")),
        ({"include_current": False}, (2024, 9, 4.0, 6.0, 7.0, "HIGH ALERT")),
        (
            {"include_current": False, "spread": "sample"},
            (2024, 9, 4.0, 8.0, 10.0, "ALERT"),
        ),
        ({"current_year": 2022}, (2022, 4, 5.3, 8.8, 10.5, "Within Expected Range")),
        (
            {"current_year": 2021, "include_current": False},
            (2021, 2, None, None, None, "Within Expected Range"),
        ),
    ],
)
def test_same_week_baselines(cases, options, expected):
    cases_df = cases(make_second_week_cases({2021: 2, 2022: 4, 2023: 6, 2024: 9}))
    assert_same_rows(
        outbreaks.same_week_alerts(cases_df, **options).drop(
            "disease_name", "epi_week_num"
        ),
        [expected],
    )


def test_week_53_is_compared_with_week_52(cases):
    rows = make_weekly_cases(
        [6], date.fromisocalendar(2019, 52, 1)
    ) + make_weekly_cases([1], date.fromisocalendar(2020, 53, 1))
    assert_same_rows(
        outbreaks.local_alerts(cases(rows)).select("epi_week_num", "baseline_mean"),
        [(53, 2.0)],
    )


@pytest.mark.parametrize(("k", "alerts"), [(2, False), (1.5, True)])
def test_rolling_threshold_is_configurable(cases, k, alerts):
    weekly_df = outbreaks.rolling_alerts(
        cases(make_weekly_cases([1, 0, 2, 3], MONDAY)), weeks=3, k=k
    )
    assert_same_rows(
        weekly_df.select("threshold", "is_alert"),
        [(None, False)] * 3 + [(1.0 + k, alerts)],
    )


def test_endemic_baseline_excludes_outbreak_masked_by_larger_one(cases):
    baseline_df = outbreaks.endemic_baselines(
        cases(make_weekly_cases([1] * 30 + [200, 20], MONDAY))
    )
    assert_same_rows(baseline_df, [("J1", "Pox", 32, 30, 2, 1.0, 1.0)])


@pytest.mark.parametrize(("max_gap_days", "sizes"), [(14, [3]), (13, [1, 2])])
def test_episodes_split_when_max_gap_is_exceeded(cases, max_gap_days, sizes):
    cases_df = cases(make_weekly_cases([1, 0, 2], MONDAY, outbreak_associated="Y"))
    assert_same_rows(
        outbreaks.group_into_episodes(cases_df, max_gap_days).select("case_count"),
        zip(sizes),
    )


def test_timeliness_column_names_reflect_thresholds(cases):
    closed_df = cases(
        [
            {"investigation_status": "Closed", "days_to_close": days}
            for days in (3, 10, 11)
        ]
    )
    row = investigations.timeliness(closed_df, prompt_days=3, target_days=10).first()
    assert (
        row.closed_3d,
        row.closed_10d,
        row.exceeded_10d,
        row.pct_meeting_target,
    ) == (1, 2, 1, 66.7)


def test_missingness_uses_rounded_percentage_and_handles_special_column_names(spark):
    null_counts = {"a.b": 1_004, "c d": 1_005, "e": 2_005, "_note": 9_000}
    df = spark.range(10_000).selectExpr(
        *(f"if(id < {n}, NULL, id) AS `{name}`" for name, n in null_counts.items())
    )
    assert_same_rows(
        completeness.missingness(df).select("field", "status"),
        [
            ("a.b", "OK"),
            ("c d", "WARNING — >10% missing"),
            ("e", "ALERT — >20% missing"),
        ],
    )


def test_invalid_code_counts_skip_missing_columns(spark):
    df = literal_table(spark, zip(["a", "A", None]), "code string")
    assert_same_rows(
        validation.invalid_code_counts(df, {"code": ["a"], "absent": ["a"]}),
        [("code", 1, 3)],
    )
    assert_same_rows(validation.invalid_code_counts(df, {"absent": ["a"]}), [])


def test_null_keys_count_as_duplicates_and_orphans(spark):
    df = literal_table(
        spark, [(1, None), (2, None), (3, "a")], "row_no bigint, key string"
    )
    assert_same_rows(
        validation.find_duplicate_rows(df, "key"), [(1, None, 2), (2, None, 2)]
    )
    assert_same_rows(
        validation.orphan_rows(df, df, "key"), [(1, None, 2), (2, None, 2)]
    )


def test_sample_size_uses_exact_ceiling_and_prefix_changes_selection(spark):
    df = spark.range(100).selectExpr("string(id) AS key", "1 AS stratum")
    sample_a, sample_b = (
        {
            row.key
            for row in stratified_sample(df, "key", ["stratum"], 0.07, prefix).collect()
        }
        for prefix in "ab"
    )
    assert len(sample_a) == len(sample_b) == 7 and sample_a != sample_b


def test_orphan_keys_null_safe_matching_is_opt_in(spark):
    child_df, parent_df = (
        spark.createDataFrame(keys, "key string")
        for keys in ([("a",), (None,)], [(None,)])
    )
    assert_same_rows(
        validation.orphan_keys(child_df, parent_df, "key"), [("a", 1), (None, 1)]
    )
    assert_same_rows(
        validation.orphan_keys(child_df, parent_df, "key", null_matches=True),
        [("a", 1)],
    )

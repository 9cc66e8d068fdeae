"""End-to-end pipelines that publish multiple outputs. Each deduplicates a table once and reuses the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epispark.definitions import (
    CRITICAL_CASE_CODES,
    ICU_NOT_HOSPITALIZED,
    ORDERED_DATES,
    UNKNOWN_CODES,
    VALID_CODES,
)
from epispark.functions.columns import any_of, counts
from epispark.operators import (
    case_counts,
    cleaning,
    completeness,
    descriptive,
    disclosure,
    frequencies,
    validation,
)
from epispark.operators.shapes import (
    empty_table,
    literal_table,
    preview,
    describe_schema,
)
from epispark.plans import steps
from epispark.plans.inputs import read_cleaned, kept
from epispark.schemas import CASES, CONTACTS, CORE_FEEDS, JURISDICTIONS, LAB_RESULTS
from epispark.session import map_concurrently, run_concurrently
from epispark.sources.feeds import delivered_feeds, read_feed, read_feeds
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import checkpoint, temporary_table


def surveillance_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, validate, clean, join, aggregate and publish the core feeds; return a one-row run summary.

    Only the cases table is required. Any other missing table triggers a warning and is treated as empty.
    """
    output = OutputFolder.for_job(spark, output_dir, "surveillance_run")
    processed_output = output.section("processed")
    reports_output = output.section("reports")
    with delivered_feeds(
        spark, data_dir, CORE_FEEDS, required=[CASES]
    ) as available_tables:
        raw_tables = {
            feed: empty_table(spark, feed.schema)
            for feed in CORE_FEEDS
            if feed not in available_tables
        } | available_tables
        steps.publish_validation(output.section("validation"), available_tables)
        (cleaned_tables, analytical_df), jurisdictions = run_concurrently(
            spark,
            lambda: steps.publish_processed(processed_output, raw_tables),
            lambda: processed_output.table("jurisdictions", raw_tables[JURISDICTIONS]),
        )
    cases = cleaned_tables[CASES].rows

    def publish_situation_report() -> None:
        weekly_summary, missingness = run_concurrently(
            spark,
            lambda: steps.publish_weekly_summary(reports_output, cases),
            lambda: steps.publish_missingness(reports_output, {"cases_clean": cases}),
        )
        situation_output = output.section("situation_report")
        steps.publish_situation_report(
            situation_output, cases, weekly_summary, missingness.drop("table_name")
        )

    run_concurrently(
        spark,
        publish_situation_report,
        lambda: steps.publish_jurisdiction_summary(
            reports_output, cases, jurisdictions
        ),
        lambda: steps.publish_tracing_metrics(reports_output, analytical_df),
    )
    coverage = case_counts.coverage(analytical_df)
    row_counts = {
        "raw_cases": cleaned_tables[CASES].figures["rows_read"],
        "kept_cases": cleaned_tables[CASES].figures["rows_kept"],
        "kept_labs": cleaned_tables[LAB_RESULTS].figures["rows_kept"],
        "kept_contacts": cleaned_tables[CONTACTS].figures["rows_kept"],
    }
    summary = coverage.select(
        *(lit(count).cast("long").alias(name) for name, count in row_counts.items()),
        "*"
    )
    return output.report(
        "run_summary", summary.withColumnRenamed("case_count", "analytical_rows")
    )


def large_case_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate cases only, publish weekly and jurisdiction summaries, and return the weekly one."""
    output = OutputFolder.for_job(spark, output_dir, "large_case_run")
    required_cols = [
        "disease_name",
        "jurisdiction_id",
        "hospitalized",
        "died",
        "completeness_score",
        *ORDERED_DATES[CASES],
    ]
    with delivered_feeds(spark, data_dir, [CASES], required=[CASES]) as tables:
        raw_cases = tables[CASES]
        flagged = validation.flag_date_order(
            cleaning.deduplicate(raw_cases, CASES).select(required_cols),
            *ORDERED_DATES[CASES]
        )
        weekly_summary, *_ = run_concurrently(
            spark,
            lambda: _publish_case_summaries(output, flagged, raw_cases.count()),
            lambda: output.csv(
                "schema", describe_schema(raw_cases), ["column_position"]
            ),
            lambda: output.csv(
                "key_field_completeness", completeness.key_field_completeness(raw_cases)
            ),
        )
    return weekly_summary


def _publish_case_summaries(
    output: OutputFolder, flagged: DataFrame, rows_read: int
) -> DataFrame:
    sort_cols = ["epi_year", "epi_week", "disease_name"]
    with temporary_table(flagged) as cases:
        weekly_summary = case_counts.weekly_totals(
            cleaning.standardize_dates(cases, ["report_date"])
        )
        jurisdiction_summary = completeness.missing_date_summary(cases)
        published_df, row_counts, _ = run_concurrently(
            output.spark,
            lambda: output.report("weekly_summary", weekly_summary, sort_cols),
            lambda: cases.agg(
                *counts(kept="true", reversed="_date_logic_error = 1")
            ).first(),
            lambda: output.csv(
                "jurisdiction_missing_dates",
                jurisdiction_summary,
                ["avg_completeness_score"],
            ),
        )
    output.csv("weekly_preview", published_df.orderBy(*sort_cols).limit(10))
    output.figures(
        "run_figures",
        {
            "rows_read": rows_read,
            "duplicates_removed": rows_read - row_counts.kept,
            "onset_after_report": row_counts.reversed,
        },
    )
    return published_df


def quality_checks_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish pre-analysis quality check results for the raw tables; return row counts and violation counts."""
    output = OutputFolder.for_job(spark, output_dir, "quality_checks_run")
    tables = read_feeds(spark, data_dir, CORE_FEEDS)
    cases = tables[CASES]
    key_violations = {
        "duplicate_case_ids": validation.duplicate_keys(cases, "case_id"),
        "orphan_lab_case_ids": validation.orphan_keys(
            tables[LAB_RESULTS], cases, "case_id"
        ),
    }
    violation_conditions = {
        "onset_after_report": validation.out_of_order(*ORDERED_DATES[CASES]),
        "invalid_codes": any_of(
            validation.code_violations(cases, CRITICAL_CASE_CODES).values()
        ),
        "icu_not_hospitalized": ICU_NOT_HOSPITALIZED,
    }

    def publish_violations(violations: dict[str, DataFrame]) -> list[tuple[str, int]]:
        return map_concurrently(
            spark, lambda name: (name, output.csv(name, violations[name])), violations
        )

    def publish_invalid_rows() -> list[tuple[str, int]]:
        with temporary_table(
            cases.where(any_of(violation_conditions.values()))
        ) as invalid_df:
            return publish_violations(
                {
                    name: invalid_df.where(condition)
                    for name, condition in violation_conditions.items()
                }
            )

    row_counts, key_violation_counts, row_violation_counts, *_ = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, lambda feed: (feed.name, tables[feed].count()), tables
        ),
        lambda: publish_violations(key_violations),
        publish_invalid_rows,
        lambda: output.csv(
            "case_completeness_overview", completeness.missingness_overview(cases)
        ),
        lambda: output.csv(
            "jurisdiction_completeness_status",
            completeness.completeness_ratings(cases),
            ["avg_completeness_score"],
        ),
    )
    return literal_table(
        spark,
        row_counts + key_violation_counts + row_violation_counts,
        "item string, item_count bigint",
    )


def descriptive_statistics_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish descriptive statistics for the cleaned cases and return the frequency tables."""
    output = OutputFolder.for_job(spark, output_dir, "descriptive_statistics_run")
    cases, _ = run_concurrently(
        spark,
        lambda: output.table("cases", read_cleaned(spark, data_dir, CASES)),
        lambda: output.table(
            "jurisdictions", read_feed(spark, data_dir, JURISDICTIONS)
        ),
    )
    sort_cols = ["tabulation", "row_value", "col_value"]
    frequency_tables, *_ = run_concurrently(
        spark,
        lambda: output.report(
            "frequency_tables", descriptive.study_frequency_tables(cases), sort_cols
        ),
        lambda: output.csv(
            "age_sex_chi_square", frequencies.chi_square(cases, "age_group", "sex")
        ),
        lambda: output.csv(
            "completeness_score_summary",
            descriptive.scores_by_disease(cases),
            ["disease_name"],
        ),
        lambda: output.csv(
            "days_to_close_summary",
            descriptive.days_to_close_by_disease(cases),
            ["disease_name"],
        ),
        lambda: output.csv("case_columns", describe_schema(cases), ["column_position"]),
        lambda: output.csv("first_cases", preview(cases, "row_no")),
    )
    return frequency_tables


def quality_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data quality report tables and return the completeness score summary."""
    output = OutputFolder.for_job(spark, output_dir, "quality_report_run")
    required_cols = [
        "jurisdiction_id",
        "disease_name",
        "investigation_status",
        "days_to_close",
        "completeness_score",
    ]
    duration_cols = ["disease_name", "n", "mean_days", "median_days", "p75", "max_days"]
    with temporary_table(
        read_cleaned(spark, data_dir, CASES).select(
            *required_cols, *descriptive.KEY_FIELDS
        )
    ) as cases:
        scores, *_ = run_concurrently(
            spark,
            lambda: output.report(
                "completeness_scores",
                descriptive.scores_by_scope(cases),
                ["jurisdiction_id"],
            ),
            lambda: output.csv(
                "key_field_frequencies",
                descriptive.key_field_frequencies(cases),
                ["field", "field_value"],
            ),
            lambda: output.csv(
                "investigation_statuses",
                descriptive.timed_investigation_statuses(cases),
            ),
            lambda: output.csv(
                "days_to_close",
                descriptive.days_to_close_by_disease(cases).select(duration_cols),
            ),
        )
    return scores


def situation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the situation report tables and chart data, and return the disease summary."""
    output = OutputFolder.for_job(spark, output_dir, "situation_report")
    required_cols = [
        "disease_name",
        "report_date",
        "case_status",
        "hospitalized",
        "died",
    ]
    with temporary_table(
        completeness.cleaned_null_indicators(
            read_feed(spark, data_dir, CASES), CASES, required_cols
        )
    ) as cases:
        missingness = checkpoint(completeness.missingness(cases))
        return steps.publish_situation_report(
            output, cases, case_counts.weekly_summary(cases), missingness
        )


def public_use_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_cases: int = 5,
) -> DataFrame:
    """Publish one de-identified row per case, suppressing fields to reach k-anonymity with k = ``min_cases``."""
    output = OutputFolder.for_job(spark, output_dir, "public_use_release")
    cases = cleaning.standardize_dates(kept(spark, data_dir, CASES), ["report_date"])
    standardized_cases = cleaning.standardize_codes(
        cases, VALID_CODES[CASES], UNKNOWN_CODES[CASES]
    )
    cells, suppression_metrics = disclosure.suppress_small_cells(
        standardized_cases, min_cases
    )
    release = output.report(
        "release", disclosure.expand_to_records(cells), ["record_no"]
    )
    output.figures("suppression", suppression_metrics)
    return release

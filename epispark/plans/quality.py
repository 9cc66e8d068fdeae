"""Jobs that compute data quality metrics and list the records that fail validation."""

from pyspark.sql import DataFrame, SparkSession

from epispark.definitions import (
    CRITICAL_CASE_CODES,
    ORDERED_DATES,
    PARENT_FEEDS,
    SERIES_KEYS,
    VALID_CODES,
)
from epispark.functions.columns import alias_columns
from epispark.operators import completeness, constraints, history, validation
from epispark.operators.sampling import stratified_sample
from epispark.operators.shapes import with_labels, union_all
from epispark.plans import steps
from epispark.plans.inputs import for_each_table, kept
from epispark.schemas import CASES, CORE_FEEDS, LAB_RESULTS, MESSAGE_FEEDS, Feed
from epispark.sources.feeds import delivered_feeds, read_feed
from epispark.sources.outputs import OutputFolder


def validation_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per check on the raw tables, and write missingness reports and duplicate rows."""
    output = OutputFolder.for_job(spark, output_dir, "validation_suite")
    with delivered_feeds(spark, data_dir, CORE_FEEDS, required=[CASES]) as tables:
        return steps.publish_validation(output, tables).checks


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that violate each NOT NULL and CHECK constraint, to show what a load would reject and why."""
    return union_all(
        with_labels(
            constraints.count_constraint_violations(
                read_feed(spark, data_dir, table.feed), table
            ),
            table_name=table.feed.name,
        )
        for table in constraints.TABLE_CONSTRAINTS
    )


def missingness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing count, completeness and alert status per field of the raw cases, lab results and contacts."""
    output = OutputFolder.for_job(spark, output_dir, "missingness_report")
    return steps.publish_missingness(
        output, {feed.name: read_feed(spark, data_dir, feed) for feed in MESSAGE_FEEDS}
    )


def completeness_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each case field's missingness before and after cleaning."""
    raw_cases = read_feed(spark, data_dir, CASES)
    return completeness.missingness_change(
        raw_cases, completeness.cleaned_null_indicators(raw_cases, CASES)
    )


def case_completeness_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the missing percentages of seven key fields of the raw cases."""
    return completeness.missingness_overview(read_feed(spark, data_dir, CASES))


def key_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required fields of the raw cases and flag fields that exceed the threshold."""
    return completeness.key_field_completeness(read_feed(spark, data_dir, CASES))


def most_missing_fields(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the fields of the cleaned cases with the highest missingness."""
    null_indicators = completeness.cleaned_null_indicators(
        read_feed(spark, data_dir, CASES), CASES
    )
    return completeness.top_missing_fields(
        completeness.missingness(null_indicators), top
    )


def jurisdiction_completeness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each jurisdiction a completeness rating based on its raw case reports."""
    return completeness.completeness_ratings(read_feed(spark, data_dir, CASES))


def jurisdiction_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mean completeness and missing report and onset dates per jurisdiction, after deduplication."""
    return completeness.missing_date_summary(kept(spark, data_dir, CASES))


def completeness_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's self-reported completeness scores with its measured field completeness."""
    return completeness.audit_completeness_scores(kept(spark, data_dir, CASES))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with a duplicate record id, with that id's row count and the row's occurrence number."""

    def find_duplicates(raw_df: DataFrame, feed: Feed) -> DataFrame:
        ranked_df = validation.rank_duplicate_rows(
            raw_df.select("row_no", *alias_columns(record_id=feed.id_column)),
            "record_id",
        )
        return ranked_df.select("row_no", "record_id", "copies", "occurrence")

    return for_each_table(spark, data_dir, MESSAGE_FEEDS, find_duplicates)


def duplicate_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate case id with its row count."""
    return validation.duplicate_keys(read_feed(spark, data_dir, CASES), "case_id")


def amended_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often later rows amend each field. Deduplication keeps the first row, so these updates are lost."""
    return for_each_table(spark, data_dir, MESSAGE_FEEDS, history.amendments)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row whose case or jurisdiction foreign key is null or has no matching parent."""

    def find_orphans(raw_df: DataFrame, feed: Feed) -> DataFrame:
        parent_feed = PARENT_FEEDS[feed]
        child_df = raw_df.select(
            "row_no",
            *alias_columns(record_id=feed.id_column, missing_key=parent_feed.id_column)
        )
        return validation.orphan_rows(
            child_df,
            read_feed(spark, data_dir, parent_feed),
            "missing_key",
            parent_feed.id_column,
        )

    return for_each_table(spark, data_dir, PARENT_FEEDS, find_orphans)


def orphan_lab_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case id in the lab results that has no matching case, with its row count."""
    labs = read_feed(spark, data_dir, LAB_RESULTS)
    cases = read_feed(spark, data_dir, CASES)
    return validation.orphan_keys(labs, cases, "case_id")


def invalid_code_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw case rows with an invalid sex, outcome or status code."""
    invalid_df = validation.invalid_code_rows(
        read_feed(spark, data_dir, CASES), CRITICAL_CASE_CODES
    )
    return invalid_df.select("row_no", "case_id", *CRITICAL_CASE_CODES)


def invalid_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid codes with their frequency and first occurrence, so they can be corrected or mapped."""
    return for_each_table(
        spark,
        data_dir,
        VALID_CODES,
        lambda raw_df, feed: validation.invalid_values(raw_df, VALID_CODES[feed]),
    )


def date_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with onset after the report date, or specimen collection after the result date."""

    def find_date_errors(raw_df: DataFrame, feed: Feed) -> DataFrame:
        invalid_df = validation.date_order_errors(raw_df, *ORDERED_DATES[feed])
        return invalid_df.select(
            "row_no",
            *alias_columns(record_id=feed.id_column),
            "start_date",
            "end_date",
            "days_reversed"
        )

    return for_each_table(spark, data_dir, ORDERED_DATES, find_date_errors)


def icu_without_hospitalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw case rows that report an ICU admission without a recorded hospital admission."""
    invalid_df = validation.icu_without_admission(read_feed(spark, data_dir, CASES))
    return invalid_df.select(
        "row_no", "case_id", "hospitalized", "icu_admission", "narrow_rule"
    )


def quality_flags_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each quality flag per jurisdiction and source system, to target feedback."""
    return validation.flags_by_sender(kept(spark, data_dir, CASES))


def audit_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.01, prefix: str = "audit:"
) -> DataFrame:
    """Draw a reproducible, weighted case sample for manual review, stratified by jurisdiction and disease."""
    return stratified_sample(
        kept(spark, data_dir, CASES), "case_id", SERIES_KEYS, rate, prefix
    )

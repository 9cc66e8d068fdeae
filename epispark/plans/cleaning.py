"""Jobs that clean the raw tables and join them into the analytical table."""

from pyspark.sql import DataFrame, SparkSession

from epispark.models.linkage import find_duplicate_groups
from epispark.operators import cleaning
from epispark.operators.shapes import count_conditions, with_labels, union_all
from epispark.plans import steps
from epispark.plans.inputs import read_cleaned, kept
from epispark.schemas import (
    CASES,
    CONTACTS,
    CORE_FEEDS,
    LAB_RESULTS,
    MESSAGE_FEEDS,
    Feed,
)
from epispark.sources.feeds import read_feed, read_feeds
from epispark.sources.outputs import OutputFolder


def clean_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated cases with standardized dates and codes, age groups, epi weeks and quality flags."""
    return _clean_and_publish(spark, data_dir, output_dir, CASES)


def clean_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated lab results with standardized dates and result codes."""
    return _clean_and_publish(spark, data_dir, output_dir, LAB_RESULTS)


def clean_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated contacts with standardized dates and outcome codes."""
    return _clean_and_publish(spark, data_dir, output_dir, CONTACTS)


def cleaning_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning would null, replace, derive or flag in each table, without writing output."""

    def count_effects(feed: Feed) -> DataFrame:
        df = kept(spark, data_dir, feed)
        conditions = {
            (name,): condition
            for name, condition in cleaning.cleaning_effects(df, feed).items()
        }
        return with_labels(
            count_conditions(df, ["effect"], conditions), table_name=feed.name
        )

    return union_all(map(count_effects, MESSAGE_FEEDS)).toDF(
        "table_name", "effect", "affected_rows", "kept_rows"
    )


def analytical_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    also_csv: bool = False,
) -> DataFrame:
    """Write the cleaned tables and the one-row-per-case analytical table, and return its main enrichment columns.

    With ``also_csv`` the four tables are exported under ``csv`` as well, for tools that cannot read Parquet.
    """
    output = OutputFolder.for_job(spark, output_dir, "analytical_dataset")
    tables, analytical_df = steps.publish_processed(
        output, read_feeds(spark, data_dir, CORE_FEEDS)
    )
    if also_csv:
        cleaned_tables = {
            f"{feed.name}_clean": table.rows for feed, table in tables.items()
        }
        for name, df in (
            cleaned_tables | {"analytical_dataset": analytical_df}
        ).items():
            output.section("csv").csv(name, df)
    excluded_cols = {
        *tables[CASES].rows.columns,
        "any_negative",
        "n_contacts_completed",
    }
    added_cols = [name for name in analytical_df.columns if name not in excluded_cols]
    return analytical_df.select(
        "case_id", "disease_name", "jurisdiction_id", *added_cols
    )


def collapse_resubmitted_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cases, treating ids that differ only by a copy suffix or extra spaces as equal."""
    fields = ["disease_name", "report_date", "jurisdiction_id"]
    return cleaning.collapse_resubmissions(read_feed(spark, data_dir, CASES), fields)


def harmonize_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each case row's dates using all known formats, and count the recovered and unparseable values."""
    dates = read_feed(spark, data_dir, CASES).select(
        "row_no", "case_id", *CASES.date_fields
    )
    return cleaning.harmonize_dates(dates, CASES.date_fields)


def probable_duplicate_persons(
    spark: SparkSession, data_dir: str, max_days_apart: int = 3, margin_bits: int = 11
) -> DataFrame:
    """Find groups of cases that are probably the same person under different ids, scored for manual review."""
    return find_duplicate_groups(
        read_cleaned(spark, data_dir, CASES), max_days_apart, margin_bits
    )


def _clean_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    output = OutputFolder.for_job(spark, output_dir, f"clean_{feed.name}")
    return steps.publish_cleaned(output, read_feed(spark, data_dir, feed), feed).rows

"""Steps that write outputs, shared by the standalone jobs and the end-to-end pipelines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import desc

from epispark.definitions import PARENT_FEEDS
from epispark.functions.columns import column, counts
from epispark.operators import (
    case_counts,
    cleaning,
    completeness,
    enrichment,
    incidence,
    tracing,
    validation,
)
from epispark.operators.keys import with_sort_prefix, without_sort_prefix
from epispark.operators.shapes import with_labels, union_all
from epispark.schemas import (
    CASES,
    CONTACTS,
    DELIVERY_COLUMNS,
    JURISDICTIONS,
    LAB_RESULTS,
    MESSAGE_FEEDS,
    Feed,
)
from epispark.session import map_concurrently, run_concurrently
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import checkpoint


@dataclass(frozen=True)
class ValidationResult:
    """Validation suite results: violation counts per check, missingness per field, and duplicate rows."""

    checks: DataFrame
    missingness: DataFrame
    duplicates: dict[Feed, DataFrame]


@dataclass(frozen=True)
class CleanedTable:
    """A cleaned table written to storage, with counts of the rows and values affected by cleaning."""

    rows: DataFrame
    figures: dict[str, int]


def publish_missingness(
    output: OutputFolder, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write a missingness report per table, sorted by descending missing percentage, and return their union."""

    def publish_report(table_name: str) -> DataFrame:
        return _write_missingness_report(
            output, table_name, completeness.missingness(tables[table_name])
        )

    return union_all(map_concurrently(output.spark, publish_report, tables))


def _write_missingness_report(
    output: OutputFolder, table_name: str, report: DataFrame
) -> DataFrame:
    return output.report(
        f"missingness_{table_name}",
        with_labels(report, table_name=table_name),
        [desc("pct_missing"), "field"],
    )


def publish_validation(
    output: OutputFolder, tables: Mapping[Feed, DataFrame]
) -> ValidationResult:
    """Run the validation suite on the available raw tables and write the results."""
    feeds = [feed for feed in MESSAGE_FEEDS if feed in tables]

    def validate_feed(feed: Feed) -> tuple[DataFrame, DataFrame, DataFrame]:
        raw_df = tables[feed]
        parent_df = tables.get(PARENT_FEEDS[feed])
        violation_counts, duplicates_df = run_concurrently(
            output.spark,
            lambda: checkpoint(validation.count_row_violations(raw_df, feed)),
            lambda: output.table(
                f"duplicates_{feed.name}",
                validation.find_duplicate_rows(raw_df, feed.id_column),
            ),
        )
        missingness_report = completeness.build_missingness_report(
            violation_counts.where("check_name = 'null'")
        )
        return duplicates_df, *run_concurrently(
            output.spark,
            lambda: validation.validate_table(
                raw_df, feed, violation_counts, duplicates_df, parent_df
            ),
            lambda: _write_missingness_report(output, feed.name, missingness_report),
        )

    duplicates, checks, missingness = zip(
        *map_concurrently(output.spark, validate_feed, feeds)
    )
    checks_report = output.report(
        "checks", union_all(checks), ["table_name", "check_name", "field"]
    )
    return ValidationResult(
        checks_report, union_all(missingness), dict(zip(feeds, duplicates))
    )


def publish_cleaned(
    output: OutputFolder, raw_df: DataFrame, feed: Feed
) -> CleanedTable:
    """Write a cleaned table and its cleaning metrics, which are collected in the same pass."""
    return _write_cleaned(output, raw_df, feed, *_clean_with_metrics(raw_df, feed))


def _clean_with_metrics(raw_df: DataFrame, feed: Feed) -> tuple[DataFrame, Observation]:
    deduped_df = cleaning.deduplicate(raw_df, feed)
    observation = Observation()
    observed_df = deduped_df.observe(
        observation,
        *counts(rows_kept="true", **cleaning.cleaning_effects(deduped_df, feed)),
    )
    standardized_df = cleaning.standardize_dates(
        observed_df.drop(*DELIVERY_COLUMNS), feed.date_fields
    )
    return cleaning.standardize_values(standardized_df, feed), observation


def _write_cleaned(
    output: OutputFolder,
    raw_df: DataFrame,
    feed: Feed,
    cleaned_df: DataFrame,
    observation: Observation,
) -> CleanedTable:
    published_df, rows_read = run_concurrently(
        output.spark,
        lambda: output.table(f"{feed.name}_clean", cleaned_df),
        raw_df.count,
    )
    metrics = {
        "rows_read": rows_read,
        "rows_removed": rows_read - observation.get["rows_kept"],
        **observation.get,
    }
    output.figures(f"{feed.name}_cleaning", metrics)
    return CleanedTable(published_df, metrics)


def publish_processed(
    output: OutputFolder, raw_tables: Mapping[Feed, DataFrame]
) -> tuple[dict[Feed, CleanedTable], DataFrame]:
    """Write the three cleaned tables and the analytical table, which is partitioned by epidemiological year.

    The cases are shuffled only once: the joins reuse the partitioning from deduplication, and the cleaned
    cases are then selected from the written analytical table.
    """
    child_feeds = (LAB_RESULTS, CONTACTS)
    labs, contacts = map_concurrently(
        output.spark,
        lambda feed: publish_cleaned(output, raw_tables[feed], feed),
        child_feeds,
    )
    cleaned_cases, observation = _clean_with_metrics(
        with_sort_prefix(raw_tables[CASES], "case_id"), CASES
    )
    joined_df = enrichment.build_analytical_table(
        cleaned_cases, labs.rows, contacts.rows, raw_tables[JURISDICTIONS]
    )
    analytical_df = output.table(
        "analytical_dataset",
        without_sort_prefix(joined_df, "case_id"),
        partition_by=["epi_year"],
    )
    projected_cases = analytical_df.select(
        *map(column, without_sort_prefix(cleaned_cases, "case_id").columns)
    )
    cases = _write_cleaned(
        output, raw_tables[CASES], CASES, projected_cases, observation
    )
    return {CASES: cases, LAB_RESULTS: labs, CONTACTS: contacts}, analytical_df


def publish_weekly_summary(
    output: OutputFolder, cases: DataFrame, fill_gaps: bool = False
) -> DataFrame:
    """Write the weekly case summary."""
    weekly_summary = case_counts.weekly_summary(cases, fill_gaps)
    return output.report(
        "weekly_case_summary", weekly_summary, ["disease_name", "epi_week_label"]
    )


def publish_jurisdiction_summary(
    output: OutputFolder, cases: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Write the yearly summary per jurisdiction and disease."""
    summary = incidence.yearly_summary(cases, jurisdictions)
    return output.report(
        "jurisdiction_summary",
        summary,
        ["jurisdiction_id", "report_year", "disease_name"],
    )


def publish_tracing_metrics(
    output: OutputFolder, enriched_cases: DataFrame
) -> DataFrame:
    """Write contact-tracing metrics from cases enriched with contact counts."""
    metrics = tracing.tracing_performance(enriched_cases)
    return output.report(
        "contact_tracing_metrics", metrics, ["jurisdiction_id", "disease_name"]
    )


def publish_situation_report(
    output: OutputFolder,
    cases: DataFrame,
    weekly_summary: DataFrame,
    missingness: DataFrame,
) -> DataFrame:
    """Write the situation report tables and chart data, and return the disease summary."""
    summary, *_ = run_concurrently(
        output.spark,
        lambda: output.report(
            "disease_summary", case_counts.disease_summary(cases), [desc("total_cases")]
        ),
        lambda: output.csv(
            "epidemic_curve",
            case_counts.epidemic_curve(weekly_summary),
            ["disease_rank", "week_position"],
        ),
        lambda: output.csv(
            "most_missing_fields", completeness.top_missing_fields(missingness)
        ),
        lambda: output.csv(
            "field_completeness",
            completeness.incomplete_fields(missingness),
            ["completeness_pct"],
        ),
    )
    output.figures("coverage", {"diseases_covered": summary.count()})
    return summary

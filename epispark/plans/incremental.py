"""Incremental load jobs. Rerunning a job with the same ``output_dir`` resumes where it stopped."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epispark.definitions import OUTCOME_COUNTS
from epispark.functions.dates import iso_year, strict_date, week_start
from epispark.operators import deliveries, history
from epispark.operators.cleaning import deduplicate
from epispark.operators.keys import ARRIVAL_ORDER
from epispark.plans.inputs import kept
from epispark.schemas import CASE_FILE_LINES, CASES, TEXT, WHOLE
from epispark.session import run_concurrently
from epispark.sources.amended_counts import IncrementalCounts
from epispark.sources.arrivals import DEFAULT_BATCHES, Arrivals
from epispark.sources.batch_tables import MergedTable
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import resolve_job_folder
from epispark.sources.workspace import checkpoint, checkpoint_and_count


def incremental_case_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the reports received since the last run into the cases table, keeping each case's first occurrence."""
    folder = resolve_job_folder(spark, output_dir, "incremental_case_load")
    table = MergedTable(
        spark, f"{folder}/cases", CASES.schema, partial(deduplicate, feed=CASES)
    )
    for batch_id, reports in Arrivals.of_feed(spark, data_dir, CASES).pending(
        folder, [table], batches
    ):
        table.upsert(batch_id, deduplicate(reports, CASES))
    return (
        table.read()
        .withColumn("report_date", strict_date("report_date"))
        .select(
            *(
                "case_id",
                "row_no",
                "disease_name",
                "jurisdiction_id",
                "case_status",
                "report_date",
            ),
            iso_year("report_date").alias("epi_year"),
            "received_at",
        )
    )


def upsert_case_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered CSV lines into the cases table, using the latest valid line for each case."""
    folder = resolve_job_folder(spark, output_dir, "upsert_case_deliveries")
    schema = (
        CASES.subset(*CASES.fields)
        .add("merge_action", TEXT)
        .add("line_id", WHOLE)
        .add("merge_no", WHOLE)
    )
    table = MergedTable(spark, f"{folder}/cases", schema, deliveries.merge_deliveries)
    quarantine = MergedTable(spark, f"{folder}/quarantine", CASE_FILE_LINES.schema)
    lines = read_feed(spark, data_dir, CASE_FILE_LINES)

    def initialize_table() -> None:
        table.append(
            0,
            kept(spark, data_dir, CASES).withColumns(
                {"merge_action": lit("kept"), "merge_no": lit(0)}
            ),
        )

    def quarantine_invalid_lines() -> None:
        invalid_lines = lines.where(deliveries.IS_RECORD).where(
            ~deliveries.is_usable_case()
        )
        new_lines = invalid_lines.join(
            quarantine.read(), ["file_name", "line_no", "line_text"], "left_anti"
        )
        quarantine.upsert(quarantine.next_batch(), new_lines)

    setup_tasks = (
        [quarantine_invalid_lines]
        if table.batches()
        else [quarantine_invalid_lines, initialize_table]
    )
    latest_df, *_ = run_concurrently(
        spark,
        lambda: checkpoint(deliveries.get_latest_case_records(lines)),
        *setup_tasks,
    )
    merge_no = table.next_batch()
    changes, n_changes = checkpoint_and_count(
        deliveries.detect_case_changes(table.stored_rows(), latest_df, merge_no)
    )
    if n_changes:
        table.upsert(merge_no, changes)
    output_cols = [
        "disease_name",
        "report_date",
        "case_status",
        "investigation_status",
        "days_to_close",
    ]
    return table.read().select("case_id", *output_cols, "merge_action", "line_id")


def weekly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the weekly summary with reports received since the last run, moving amended cases to their new group."""
    folder = resolve_job_folder(spark, output_dir, "weekly_summary_refresh")
    group_keys = ["disease_name", "week_start"]
    required_cols = [
        "case_id",
        *group_keys,
        "case_status",
        "hospitalized",
        "died",
        *ARRIVAL_ORDER,
    ]
    arrivals = Arrivals.of_feed(spark, data_dir, CASES)
    reports = replace(
        arrivals,
        rows=arrivals.rows.withColumn(
            "week_start", week_start(strict_date("report_date"))
        ),
    )
    schema = reports.rows.select(required_cols).schema
    summary = IncrementalCounts(
        spark,
        folder,
        schema,
        "case_id",
        group_keys,
        OUTCOME_COUNTS,
        max_count_folders=1,
    )
    for batch_id, batch_df in reports.pending(
        folder, [summary.versions, summary.counts], batches
    ):
        summary.apply(batch_id, batch_df.select(required_cols))
    return summary.counts.read()


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's classification and investigation status history, with a validity period per version."""
    return history.versions(
        read_feed(spark, data_dir, CASES),
        "case_id",
        ["case_status", "investigation_status"],
    )

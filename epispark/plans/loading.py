"""Jobs that load raw files and tables into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epispark.functions.columns import row_count
from epispark.operators import constraints, deliveries
from epispark.operators.cleaning import add_epi_week
from epispark.operators.completeness import column_profile
from epispark.operators.constraints import TABLE_CONSTRAINTS, TableConstraints
from epispark.operators.shapes import with_labels, union_all
from epispark.operators.skew import KeyBits, find_hot_keys
from epispark.schemas import CASE_FILE_LINES, CASES, CORE_FEEDS, Feed
from epispark.session import map_concurrently, run_concurrently
from epispark.sources.batch_tables import BatchTable
from epispark.sources.csv_files import (
    SOURCE_FILE,
    load_raw_tables,
    open_csv,
    with_load_time,
)
from epispark.sources.feeds import delivered_feeds, read_feed_with_row_key, read_feed
from epispark.sources.filesystem import exists
from epispark.sources.outputs import OutputFolder, resolve_job_folder
from epispark.sources.workspace import checkpoint, temporary_folder


def extract_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables to CSV, then reload and profile them to show that the round trip is lossless."""
    output = OutputFolder.for_job(spark, output_dir, "extract_raw_tables")
    with delivered_feeds(spark, data_dir, CORE_FEEDS) as tables:

        def export_feed(feed: Feed) -> None:
            source_cols = [
                name for name in tables[feed].columns if not name.startswith("_")
            ]
            output.csv(feed.csv_name, tables[feed].select(source_cols))

        map_concurrently(spark, export_feed, tables)
    return profile_raw_files(spark, output.path)


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and characters per column of the raw CSV tables in a folder. Missing tables are skipped."""

    def profile_feed(feed: Feed, rows: DataFrame) -> DataFrame:
        source_cols = [name for name in rows.columns if not name.startswith("_")]
        return with_labels(
            column_profile(rows, source_cols),
            table_name=feed.name,
            source_file=feed.csv_name,
        )

    with temporary_folder(spark, "csv") as staging_dir:
        if not (tables := load_raw_tables(spark, data_dir, staging=staging_dir)):
            raise FileNotFoundError(f"found none of the raw CSV tables in {data_dir}")
        profiles = checkpoint(
            union_all(profile_feed(feed, rows) for feed, rows in tables.items())
        )
    return profiles.select(
        "table_name",
        "column_name",
        "source_file",
        "row_count",
        "null_count",
        "total_chars",
    )


def load_sender_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV tables, tolerating inconsistent headers and malformed lines, and count outcomes per file.

    Each table is written under its name, with each row's outcome. Malformed lines, repeated headers and records
    with unparseable numbers are written under ``quarantine``, with their file, line and original text.
    """
    output = OutputFolder.for_job(spark, output_dir, "load_sender_files")
    if not (
        feeds := [
            feed for feed in CORE_FEEDS if exists(spark, f"{data_dir}/{feed.csv_name}")
        ]
    ):
        raise FileNotFoundError(f"found none of the raw CSV tables in {data_dir}")

    def load_feed(feed: Feed) -> DataFrame:
        table = open_csv(spark, f"{data_dir}/{feed.csv_name}", feed.schema, staging_dir)
        df = table.rows(numbered="row_no" in feed.schema.names, with_outcome=True)
        output.table(feed.name, df, compression="zstd")
        output.section("quarantine").table(
            feed.name, table.quarantine(), compression="zstd"
        )
        return with_labels(table.outcomes(), table_name=feed.name)

    with temporary_folder(spark, "csv") as staging_dir:
        outcomes = union_all(map_concurrently(spark, load_feed, feeds))
        return output.report(
            "outcomes", outcomes, ["table_name", "file_name", "outcome"]
        )


def load_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines as cases, write valid and malformed records to separate tables, and return both."""
    output = OutputFolder.for_job(spark, output_dir, "load_case_files")
    records = deliveries.parse_records(read_feed(spark, data_dir, CASE_FILE_LINES))
    valid_df = records.where("NOT malformed").select(
        "line_id", *CASES.fields, col("file_name").alias(SOURCE_FILE)
    )
    loaded_df, malformed_df = run_concurrently(
        spark,
        lambda: output.table("cases", with_load_time(valid_df)),
        lambda: output.table("malformed_lines", records.where("malformed")),
    )
    loaded_df = loaded_df.withColumns(
        {"file_name": col(SOURCE_FILE), "malformed": lit(False)}
    )
    return union_all(
        df.select("line_id", "file_name", *CASES.fields, "malformed")
        for df in (loaded_df, malformed_df)
    )


def infer_case_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and nullability of each column from all records in the delivered case files."""
    return deliveries.infer_types(read_feed(spark, data_dir, CASE_FILE_LINES))


def constrained_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw rows into the target tables, enforcing their constraints, and count the rows by outcome.

    Every raw row is written to either its target table or that table's rejected rows. Later loads into the
    same folder process only the rows that have not already been loaded or rejected.
    """
    folder = resolve_job_folder(spark, output_dir, "constrained_table_load")
    loads = {
        table.feed: _TableLoad(spark, data_dir, table, folder)
        for table in TABLE_CONSTRAINTS
    }
    loads[CASES].admit(parents=None)
    cases = loads[CASES].loaded.read()

    def complete_load(feed: Feed) -> DataFrame:
        if feed is not CASES:
            loads[feed].admit(cases)
        loads[feed].reject(cases)
        return checkpoint(with_labels(loads[feed].outcomes(), table_name=feed.name))

    return union_all(map_concurrently(spark, complete_load, loads))


class _TableLoad:
    """Load state for one target table: its raw input and the output tables for loaded and rejected rows."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: TableConstraints, folder: str
    ):
        feed = table.feed
        raw_df, row_key = read_feed_with_row_key(spark, data_dir, feed)
        schema = StructType(
            [
                *feed.schema,
                *(raw_df.schema[name] for name in row_key if name != "row_no"),
            ]
        )
        self.table = table
        self.identity = [*row_key, feed.id_column]
        self.raw = constraints.with_row_numbers(raw_df.to(schema), table)
        self.hot = (
            find_hot_keys(raw_df, [table.parent.id_column]) if table.parent else None
        )
        self.loaded = BatchTable(
            spark, f"{folder}/{feed.name}", add_epi_week(self.raw).schema
        )
        self.rejected = BatchTable(
            spark,
            f"{folder}/rejected/{feed.name}",
            with_labels(self.raw, outcome="").schema,
        )
        self.doubts: list[KeyBits] | None = None

    def admit(self, parents: DataFrame | None) -> None:
        pending_df = self._unsettled(self.raw)
        loaded_df = self.loaded.read()
        self.doubts = constraints.find_suspect_keys(
            pending_df, self.table, loaded_df, parents
        )
        valid_df = constraints.filter_loadable_rows(
            pending_df, self.table, loaded_df, parents, self.hot, self.doubts
        )
        self.loaded.append(self.loaded.next_batch(), add_epi_week(valid_df))

    def reject(self, parents: DataFrame) -> None:
        """Append the rows that ``admit`` did not load to the rejected table, with their rejection reason."""
        remaining_df = self._unsettled(
            constraints.filter_rejection_candidates(self.raw, self.table, self.doubts)
        )
        rejected_df = constraints.with_rejection_reason(
            remaining_df, self.table, parents, self.hot
        )
        self.rejected.append(self.rejected.next_batch(), rejected_df)

    def outcomes(self) -> DataFrame:
        outcome_dfs = (
            with_labels(self.loaded.read(), outcome=constraints.LOADED),
            self.rejected.read(),
        )
        return (
            union_all(df.select("outcome") for df in outcome_dfs)
            .groupBy("outcome")
            .agg(row_count("row_count"))
        )

    def _unsettled(self, rows: DataFrame) -> DataFrame:
        processed_df = self.loaded.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return constraints.without(rows, processed_df, self.identity)

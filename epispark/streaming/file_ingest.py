"""Streaming ingestion of case file lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from epispark.operators.deliveries import malformed_lines, parse_records, receipts
from epispark.operators.shapes import add_up
from epispark.schemas import CASES
from epispark.sources.batch_tables import MergedTable
from epispark.sources.csv_files import LOAD_TIME, SOURCE_FILE
from epispark.streaming.runner import (
    Consumer,
    foreach_batch_writer,
    parquet_stream_writer,
)


class CaseFileIngest(Consumer):
    """Appends valid records to ``accepted`` and malformed lines to ``quarantine``, and tracks line counts per file."""

    _RECEIPT_SCHEMA = "file_name string, accepted_lines bigint, rejected_lines bigint, skipped_lines bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sum_by_file = partial(add_up, key=["file_name"])
        self.receipts = MergedTable(
            spark, f"{folder}/receipts", self._RECEIPT_SCHEMA, sum_by_file
        )

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Return the writers for the ``accepted``, ``quarantine`` and ``receipts`` tables."""
        accepted = (
            parse_records(lines)
            .where("NOT malformed")
            .withColumns(
                {SOURCE_FILE: col("file_name"), LOAD_TIME: current_timestamp()}
            )
            .select(*CASES.fields, "line_id", SOURCE_FILE, LOAD_TIME)
        )
        return [
            parquet_stream_writer(accepted, f"{self.folder}/accepted"),
            parquet_stream_writer(malformed_lines(lines), f"{self.folder}/quarantine"),
            foreach_batch_writer(
                lines,
                lambda df, batch_id: self.receipts.upsert(batch_id, receipts(df)),
                self.folder,
            ),
        ]

    def result(self) -> DataFrame:
        """Return the current counts of accepted, rejected and skipped lines per file."""
        return self.receipts.read()

"""Read and write CSV files with headers so that values round-trip losslessly."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, every, lit, struct
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from epispark.functions.columns import alias_columns, row_count
from epispark.functions.csv_records import parse_typed_value
from epispark.schemas import CORE_FEEDS, INSTANT, NUMBER, TEXT, WHOLE, Feed
from epispark.session import map_concurrently
from epispark.sources.csv_reading import BAD_NUMBER, LOADED, read_records
from epispark.sources.filesystem import exists
from epispark.sources.workspace import new_folder

log = logging.getLogger(__name__)

LOAD_TIME = "_load_timestamp"
SOURCE_FILE = "_source_file"
SOURCE_LINE = "_source_line"
LOAD_OUTCOME = "_load_outcome"

# Quotes are doubled, backslashes are literal, surrounding whitespace is preserved, and only empty fields are null.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Candidate types for schema inference, narrowest first, each with the pattern its values must match.
_INFERRED_TYPES = (
    (IntegerType(), ""),
    (WHOLE, ""),
    (NUMBER, ""),
    (DateType(), r"\A\d{4}-\d\d-\d\d\z"),
    (INSTANT, r"\A\d{4}-\d\d-\d\d"),
)


@dataclass(frozen=True)
class CsvTable:
    """Parse results for every line of a set of CSV files. ``records`` is the output of ``read_records``."""

    records: DataFrame

    @property
    def numbered_by_position(self) -> bool:
        """Whether the files lack ``row_no``, so row numbers are positional and shift if an earlier file is added."""
        return "row_no" not in self.records.schema["fields"].dataType.names

    def rows(self, numbered: bool = True, with_outcome: bool = False) -> DataFrame:
        """Return the parsed records with their load timestamp, source file, source line and, optionally, outcome."""
        row_no_cols = ["row_no"] if numbered and self.numbered_by_position else []
        source_cols = alias_columns(
            **{SOURCE_FILE: "file_name", SOURCE_LINE: "line_no"}
        )
        outcome_cols = [F.col("outcome").alias(LOAD_OUTCOME)] if with_outcome else []
        parsed = self.records.where(F.col("outcome").isin(LOADED, BAD_NUMBER))
        return with_load_time(
            parsed.select(*row_no_cols, "fields.*", *source_cols, *outcome_cols)
        )

    def quarantine(self) -> DataFrame:
        """Return the location, outcome and raw text of every record that did not load cleanly."""
        return self.records.where(F.col("outcome") != LOADED).select(
            "file_name", "line_no", "outcome", "raw_line"
        )

    def outcomes(self) -> DataFrame:
        """Count records by file and outcome."""
        return self.records.groupBy("file_name", "outcome").agg(
            row_count("record_count")
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, one per partition."""
    df.write.options(**_DIALECT, header=True, timestampFormat=_TIMESTAMP_FORMAT).csv(
        path
    )


def with_load_time(df: DataFrame) -> DataFrame:
    """Add the current time as the load timestamp, using a literal so that recomputation cannot change it."""
    return df.withColumn(LOAD_TIME, lit(datetime.now(timezone.utc)))


def open_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    staging: str | None = None,
) -> CsvTable:
    """Read a CSV file or folder, resolving columns by each file's own header and warning about invalid lines.

    Types are looked up in ``schema`` by name, and undeclared columns remain strings. Without a schema, each column
    gets the narrowest type that fits all its values. Lines are staged in ``staging``, or in a new folder by default.

    Raises ``FileNotFoundError`` if the path does not exist and ``ValueError`` if it has no parseable rows.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"no such table: {path}")
    records = read_records(
        spark, path, schema or StructType(), staging or new_folder(spark, "csv")
    )
    outcome_counts = dict(records.groupBy("outcome").count().collect())
    if not outcome_counts.keys() & {LOADED, BAD_NUMBER}:
        raise ValueError(f"table has no rows that can be read: {path} {outcome_counts}")
    if outcome_counts.keys() != {LOADED}:
        log.warning(
            "not every line of %s is sound: %s; load_sender_files lists them",
            path,
            outcome_counts,
        )
    return CsvTable(records if schema else _with_inferred_types(records))


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Load rows with ``open_csv``, generating ``row_no`` in file order if the schema has it and the files do not."""
    numbered = schema is not None and "row_no" in schema.names
    return open_csv(spark, path, schema, staging).rows(numbered).drop(SOURCE_LINE)


def load_raw_tables(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = CORE_FEEDS,
    staging: str | None = None,
) -> dict[Feed, DataFrame]:
    """Load the raw CSV tables in a folder. Missing tables are skipped with a warning; empty ones raise an error."""

    def load_feed(feed: Feed) -> DataFrame | None:
        try:
            return load_csv(spark, f"{folder}/{feed.csv_name}", feed.schema, staging)
        except FileNotFoundError as exc:
            log.warning("skipping %s: %s", feed.name, exc)
            return None

    return {
        feed: df
        for feed, df in zip(feeds, map_concurrently(spark, load_feed, feeds))
        if df is not None
    }


def _with_inferred_types(records: DataFrame) -> DataFrame:
    raw_cols = {
        name: F.col("fields")[name] for name in records.schema["fields"].dataType.names
    }
    type_checks = (
        array(
            *(
                every(col.rlike(pattern) & _is_null_or_fits(col, dtype))
                for dtype, pattern in _INFERRED_TYPES
            )
        )
        for col in raw_cols.values()
    )
    typed_cols = {}
    for name, check_results in zip(
        raw_cols, records.where(F.col("outcome") == LOADED).agg(*type_checks).first()
    ):
        matching_types = (
            dtype
            for (dtype, _), all_match in zip(_INFERRED_TYPES, check_results)
            if all_match
        )
        typed_cols[name] = parse_typed_value(raw_cols[name], next(matching_types, TEXT))
    return records.withColumn("fields", struct(*alias_columns(**typed_cols)))


def _is_null_or_fits(raw_col: Column, data_type: DataType) -> Column:
    return raw_col.isNull() | parse_typed_value(raw_col, data_type).isNotNull()

"""Locate and read the input tables in a folder, stored as Parquet or CSV."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epispark.schemas import CASE_FILE_LINES, Feed
from epispark.session import map_concurrently
from epispark.sources.csv_files import (
    SOURCE_FILE,
    SOURCE_LINE,
    load_raw_tables,
    open_csv,
)
from epispark.sources.file_order import read_file_lines
from epispark.sources.filesystem import exists
from epispark.sources.workspace import temporary_folder


def parquet_path(folder: str, feed: Feed) -> str:
    """Return the feed's Parquet path under ``folder``. The path may be a single file or a folder of files."""
    return f"{folder}/{feed.name}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a table with its declared schema, preferring Parquet and falling back to CSV."""
    return read_feed_with_row_key(spark, folder, feed)[0].drop(SOURCE_LINE)


def read_feed_with_row_key(
    spark: SparkSession, folder: str, feed: Feed
) -> tuple[DataFrame, tuple[str, ...]]:
    """Read a table like ``read_feed``, also returning the row key columns, which stay stable as the table grows."""
    parquet = parquet_path(folder, feed)
    csv = f"{folder}/{feed.csv_name}"
    if exists(spark, parquet):
        return spark.read.schema(feed.schema).parquet(parquet), (
            "line_id" if feed is CASE_FILE_LINES else "row_no",
        )
    if not exists(spark, csv):
        raise FileNotFoundError(f"found neither {parquet} nor {csv}")
    if feed is CASE_FILE_LINES:
        return read_file_lines(spark, csv), ("file_name", "line_no")
    table = open_csv(spark, csv, feed.schema)
    numbered = "row_no" in feed.schema.names
    return table.rows(numbered), (
        (SOURCE_FILE, SOURCE_LINE)
        if numbered and table.numbered_by_position
        else ("row_no",)
    )


def read_feeds(
    spark: SparkSession, folder: str, feeds: Iterable[Feed]
) -> dict[Feed, DataFrame]:
    """Read multiple tables, all of which must exist."""
    return {feed: read_feed(spark, folder, feed) for feed in feeds}


@contextmanager
def delivered_feeds(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed],
    required: Iterable[Feed] = (),
) -> Iterator[dict[Feed, DataFrame]]:
    """Yield the tables present in a folder, with their columns as delivered, ready for repeated scans.

    A missing table is skipped with a warning unless it is ``required``. CSV is parsed once and staged as
    Parquet until the context exits.
    """
    with temporary_folder(spark, "csv") as staging:

        def load_feed(feed: Feed) -> DataFrame | None:
            if exists(spark, parquet_path(folder, feed)):
                return spark.read.parquet(parquet_path(folder, feed))
            return load_raw_tables(spark, folder, [feed], staging).get(feed)

        tables = {
            feed: df
            for feed, df in zip(feeds, map_concurrently(spark, load_feed, feeds))
            if df is not None
        }
        if missing := [feed.name for feed in required if feed not in tables]:
            raise FileNotFoundError(f"{folder} lacks the tables {missing}")
        yield tables

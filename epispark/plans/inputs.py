"""Readers for the raw, deduplicated and cleaned tables that jobs use as input."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from epispark.operators.cleaning import clean, deduplicate
from epispark.operators.keys import with_sort_prefix
from epispark.operators.shapes import with_labels, union_all
from epispark.schemas import CASES, JURISDICTIONS, MESSAGE_FEEDS, Feed
from epispark.session import map_concurrently
from epispark.sources.feeds import read_feed


def kept(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and deduplicate a feed, keeping the first delivered row of each record with its raw values."""
    return deduplicate(read_feed(spark, data_dir, feed), feed)


def read_cleaned(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and clean a feed. The result is lazy, so a job reads and cleans only the columns that it uses."""
    return clean(read_feed(spark, data_dir, feed), feed)


def read_cases_for_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cases, partitioned so that a join on ``case_id`` does not shuffle them again."""
    return clean(with_sort_prefix(read_feed(spark, data_dir, CASES), "case_id"), CASES)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register temporary views for the jurisdictions, the cleaned tables and the raw tables (as ``<name>_raw``)."""
    read_feed(spark, data_dir, JURISDICTIONS).createOrReplaceTempView(
        JURISDICTIONS.name
    )
    for feed in MESSAGE_FEEDS:
        raw_df = read_feed(spark, data_dir, feed)
        raw_df.createOrReplaceTempView(f"{feed.name}_raw")
        clean(raw_df, feed).createOrReplaceTempView(feed.name)


def for_each_table(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    check: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply ``check`` to each feed's raw table and union the results, with ``table_name`` as the first column."""

    def run_check(feed: Feed) -> DataFrame:
        return with_labels(
            check(read_feed(spark, data_dir, feed), feed), table_name=feed.name
        )

    return union_all(map_concurrently(spark, run_check, feeds))

"""Read text files in parallel while preserving line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, monotonically_increasing_id, struct

from epispark.functions.columns import alias_columns, row_count
from epispark.operators.skew import lookup_join
from epispark.schemas import CASE_FILE_LINES
from epispark.sources.workspace import checkpoint


def scan_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each line as ``value``, with its ``file_name``, ``split`` and a ``counter`` increasing within the split.

    The counters depend on how Spark packs splits into tasks, so materialize the result before numbering the lines.
    """
    position_cols = alias_columns(
        file_name=col("_metadata.file_name"),
        split=struct("_metadata.file_path", "_metadata.file_block_start"),
        counter=monotonically_increasing_id(),
    )
    return spark.read.text(path, lineSep=line_sep).select("value", *position_cols)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``file_no`` and ``line_id`` ordered by path, all starting at 1.

    A task reads a split sequentially, so a line's number is its position in the split plus the line count of all
    preceding splits. Only the splits need sorting, not the lines.
    """
    split_stats = lines.groupBy("split").agg(
        row_count("size"), F.max("counter").alias("last")
    )
    split_window = Window.orderBy("split")
    offsets = alias_columns(
        line_id=F.sum("size").over(split_window) - col("last"),
        line_no=F.sum("size").over(split_window.partitionBy("split.file_path"))
        - col("last"),
        file_no=dense_rank().over(Window.orderBy("split.file_path")),
    )
    joined = lookup_join(
        lines,
        checkpoint(split_stats.select("split", *offsets)),
        "split",
        spread_by="counter",
    )
    line_numbers = {name: col(name) + col("counter") for name in ("line_id", "line_no")}
    return joined.withColumns(line_numbers).drop("split", "counter")


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of delivered files, treating path order as delivery order."""
    lines = number_lines(checkpoint(scan_lines(spark, folder)))
    return lines.withColumnRenamed("value", "line_text").select(CASE_FILE_LINES.fields)

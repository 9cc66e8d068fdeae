"""DataFrame construction and reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count_if, inline, lit
from pyspark.sql.types import StructType

from epispark.functions.columns import Condition, holds, row_count, sums
from epispark.functions.rates import percent
from epispark.sources.workspace import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify the source of the rows after a union."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any DataFrame."""
    return rows.agg(aggregate).scalar()


def with_share_of_total(
    df: DataFrame, count_col: str, output_col: str, decimals: int | None = None
) -> DataFrame:
    """Add ``count_col`` as a percentage of the grand total, without moving all rows to one partition."""
    checkpointed = checkpoint(df)
    return checkpointed.withColumn(
        output_col,
        percent(count_col, scalar_aggregate(checkpointed, F.sum(count_col)), decimals),
    )


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum all other columns."""
    return rows.groupBy(*key).agg(
        *sums(*(name for name in rows.columns if name not in key))
    )


def count_conditions(
    rows: DataFrame,
    label_cols: Sequence[str],
    conditions: Mapping[tuple[str, ...], Condition],
) -> DataFrame:
    """Count the rows matching each condition in a single scan.

    Returns one row per condition: its key in ``label_cols``, then ``matching_rows`` and ``total_rows``.
    """
    match_counts = array(
        *(count_if(holds(condition)) for condition in conditions.values())
    )
    label_arrays = {
        name: lit([key[i] for key in conditions]) for i, name in enumerate(label_cols)
    }
    return (
        rows.agg(
            match_counts.cast("array<bigint>").alias("matching_rows"),
            row_count("total_rows"),
        )
        .withColumns(
            {
                name: values.cast("array<string>")
                for name, values in label_arrays.items()
            }
        )
        .select(inline(arrays_zip(*label_cols, "matching_rows")), "total_rows")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a run manifest. Reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return the position, name, type and nullability of each column."""
    columns = (
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(rows.schema, start=1)
    )
    schema_ddl = (
        "column_position int, column_name string, data_type string, nullable boolean"
    )
    return literal_table(rows.sparkSession, columns, schema_ddl).hint("rebalance")


def preview(rows: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``."""
    return rows.orderBy(order_by).limit(n)

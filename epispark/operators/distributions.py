"""Exact summary statistics, including quantiles, for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module counts the
values first and derives quantiles from the cumulative counts, which ``running_totals`` distributes across
tasks when a group has too many distinct values for a single task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    sqrt,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from epispark.functions.columns import (
    column,
    alias_columns,
    present,
    row_count,
    sum_where,
)
from epispark.operators.skew import find_hot_keys, running_totals
from epispark.sources.workspace import checkpoint_and_count

QuantileMethod = Literal["averaged", "lowest", "linear", "approx"]
QUARTILES = (25, 50, 75)


def value_counts(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``value`` of a column per group, including nulls."""
    return df.groupBy(*by, column(measure).alias("value")).agg(row_count("frequency"))


def describe(
    df: DataFrame,
    measure: str,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = QUARTILES,
    method: QuantileMethod = "averaged",
) -> DataFrame:
    """Compute ``n``, ``n_missing``, ``mean``, ``sd``, ``min``, ``max`` and percentiles (e.g. ``p25``) per group.

    ``lowest`` returns the smallest value whose cumulative percentage reaches the percentile. ``averaged`` does
    the same, but averages it with the next value on an exact match. ``linear`` interpolates.
    ``approx`` estimates ``lowest`` from sketches in a single aggregation.
    """
    if method == "approx":
        return _describe_approx(df, column(measure), by, percentiles)
    if not by:
        return describe(
            df.withColumn("_all", lit(True)), measure, ["_all"], percentiles, method
        ).drop("_all")
    return describe_counts(value_counts(df, measure, by), by, percentiles, method)


def describe_counts(
    frequencies: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = QUARTILES,
    method: QuantileMethod = "averaged",
) -> DataFrame:
    """Compute the ``describe`` statistics from pre-aggregated counts, such as the output of ``value_counts``."""
    value, weight = col("value"), col("weight")
    weighted, n_rows = checkpoint_and_count(
        frequencies.withColumn(
            "weight", when(present(value), col("frequency")).otherwise(0)
        )
    )
    sum_exprs = {"rank": weight, "sum": weight * zeroifnull(value.cast("double"))}
    ranked = running_totals(
        weighted, by, ["value"], sum_exprs, find_hot_keys(weighted, by, n_rows)
    )
    n = F.sum(weight)
    mean = try_divide("sum_total", "rank_total")
    return ranked.groupBy(*by).agg(
        *alias_columns(
            n=n,
            n_missing=sum_where(value.isNull(), "frequency"),
            mean=F.max(mean),
            sd=sqrt(try_divide(F.sum(weight * (value - mean) ** 2), n - 1)),
            min=F.min(value),
            max=F.max(value),
        ),
        *(
            _quantile(percentile, method).alias(f"p{percentile}")
            for percentile in percentiles
        ),
    )


def _describe_approx(
    df: DataFrame, value: Column, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    return df.groupBy(*by).agg(
        *alias_columns(
            n=count(value),
            n_missing=count_if(value.isNull()),
            mean=avg(value),
            sd=stddev(value),
        ),
        *alias_columns(min=F.min(value), max=F.max(value)),
        *(
            percentile_approx(value, percentile / 100).alias(f"p{percentile}")
            for percentile in percentiles
        ),
    )


def _quantile(percentile: int, method: QuantileMethod) -> Column:
    """Build a quantile expression. Ranks are scaled by 100 and compared as integers to avoid rounding errors."""
    if not 0 < percentile < 100:
        raise ValueError(
            f"a percentile must lie between 0 and 100, not at {percentile}"
        )

    def value_at(scaled_rank: Column) -> Column:
        return F.min(when(col("rank") * 100 >= scaled_rank, col("value")))

    n = col("rank_total")
    if method == "lowest":
        return value_at(n * percentile)
    if method == "averaged":
        return (value_at(n * percentile) + value_at(n * percentile + 1)) / 2
    if method == "linear":
        position = (n - 1) * percentile + 100
        lower = value_at(position - 99)
        upper = value_at(position)
        return lower + (upper - lower) * (F.max(position % 100) / 100)
    raise ValueError(f"unknown quantile method: {method}")

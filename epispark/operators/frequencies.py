"""Frequency tables and the chi-square test of independence. Multiple tables are computed in a single pass."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from epispark.functions.columns import (
    column,
    alias_columns,
    present,
    row_count,
    explode_rows,
)
from epispark.functions.moments import square
from epispark.functions.rates import percent, percent_of_group
from epispark.operators.shapes import scalar_aggregate, with_share_of_total
from epispark.operators.skew import find_hot_keys, running_totals
from epispark.sources.workspace import checkpoint, checkpoint_and_count

# P-values below this threshold are reported as 0.
SMALLEST_P_VALUE = 1e-9


def one_way_frequencies(df: DataFrame, field: str) -> DataFrame:
    """Return the ``frequency`` and ``pct`` of each non-null value of a field."""
    frequencies = df.where(present(field)).groupBy(field).agg(row_count("frequency"))
    return with_share_of_total(frequencies, "frequency", "pct")


def field_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the frequency, percentage and cumulative frequency of each field's values as strings, nulls first."""
    frequencies, n_rows = checkpoint_and_count(
        df.select(*(column(field).cast("string") for field in fields))
        .unpivot([], list(fields), "field", "field_value")
        .groupBy("field", "field_value")
        .agg(row_count("frequency"))
    )
    hot_keys = find_hot_keys(frequencies, ["field"], n_rows)
    return running_totals(
        frequencies, ["field"], ["field_value"], {"so_far": "frequency"}, hot_keys
    ).select(
        "field",
        "field_value",
        "frequency",
        *alias_columns(
            pct=percent("frequency", "so_far_total"), cumulative_frequency="so_far"
        ),
    )


def cross_tabulate(
    df: DataFrame, tabulations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute cell counts and total, column and row percentages for named one-way and two-way tables.

    Each table excludes rows with a null in any of its fields. One-way tables have only the total percentage.
    """

    def build_cell(name: str, fields: Sequence[str]) -> dict[str, Column]:
        row_value, col_value, *_ = (*map(column, fields), lit(None))
        return {
            "tabulation": when(present(*fields), name),
            "row_value": row_value.cast("string"),
            "col_value": col_value.cast("string"),
        }

    is_two_way = present("col_value")
    return (
        df.select(
            explode_rows(
                build_cell(name, fields) for name, fields in tabulations.items()
            )
        )
        .where(present("tabulation"))
        .groupBy("tabulation", "row_value", "col_value")
        .agg(row_count("frequency"))
        .withColumns(
            {
                "pct_total": percent_of_group("frequency", ["tabulation"]),
                "pct_column": when(
                    is_two_way,
                    percent_of_group("frequency", ["tabulation", "col_value"]),
                ),
                "pct_row": when(
                    is_two_way,
                    percent_of_group("frequency", ["tabulation", "row_value"]),
                ),
            }
        )
    )


def chi_square(df: DataFrame, row_field: str, column_field: str) -> DataFrame:
    """Return Pearson's chi-square test of independence and Cramer's V for two fields as a single row.

    Each empty cell contributes its expected count to the statistic. These sum to the grand total minus the
    expected counts of the non-empty cells, so empty cells never need to be materialized.
    """
    cells = checkpoint(
        df.where(present(row_field, column_field))
        .groupBy(row_field, column_field)
        .agg(row_count("observed"))
    )
    row_total, column_total = (
        F.sum("observed").over(Window.partitionBy(name))
        for name in (row_field, column_field)
    )
    expected = col("margins").cast("double") / scalar_aggregate(
        cells, F.sum("observed")
    )
    totals = (
        cells.withColumn("margins", row_total.cast("decimal(19, 0)") * column_total)
        .withColumn("deviation", (col("observed") - expected) ** 2 / expected)
        .agg(
            *alias_columns(
                n=zeroifnull(F.sum("observed")),
                free_rows=greatest(count_distinct(row_field) - 1, lit(0)),
                free_columns=count_distinct(column_field) - 1,
                margins=F.sum("margins"),
                deviation=F.sum("deviation"),
            )
        )
    )
    dof = (col("free_rows") * col("free_columns")).cast("int")
    empty_cell_contribution = try_divide(
        (square("n") - col("margins")).cast("double"), "n"
    )
    statistic = when(dof > 0, col("deviation") + empty_cell_contribution)
    cramers_v = sqrt(
        try_divide(statistic, col("n") * least("free_rows", "free_columns"))
    )
    result_cols = alias_columns(
        degrees_of_freedom=dof,
        chi_square=statistic,
        p_value=lit(0.0),
        cramers_v=cramers_v,
    )
    result_df = checkpoint(totals.select("n", *result_cols))

    result = result_df.first()
    p_value = (
        chi_square_tail(result.chi_square, result.degrees_of_freedom)
        if result.degrees_of_freedom
        else None
    )
    return result_df.withColumn("p_value", lit(p_value).cast("double"))


def chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    parity = degrees_of_freedom % 2
    powers = (i + parity / 2 for i in range(degrees_of_freedom // 2))
    series = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    p_value = min(series + parity * math.erfc(math.sqrt(half_stat)), 1.0)
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0

"""Daily and weekly time series.

These operators work on rows aggregated by day or week. The length of a series is bounded by its date
range regardless of case volume, so windows over a whole series are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    row_number,
    when,
)

from epispark.functions.columns import alias_columns, present, row_count
from epispark.functions.dates import date_sequence, week_start
from epispark.operators.shapes import add_up


def aggregate_by_report_week(
    cases: DataFrame, series_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate cases by series and ``week_start``, computing ``case_count`` by default.

    Cases with a null in ``report_date`` or any of ``series_keys`` are excluded.
    """
    return (
        cases.where(present(*series_keys, "report_date"))
        .groupBy(*series_keys, week_start("report_date").alias("week_start"))
        .agg(*(aggregates or [row_count("case_count")]))
    )


def fill_missing_weeks(
    weekly: DataFrame,
    series_keys: Sequence[str],
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add the missing weeks of each series, with 0 in all count columns.

    ``start`` and ``end`` must be Mondays that bound the series, and default to its first and last week.
    Each row is exploded over the weeks before the next row, which avoids joining a calendar table.
    """
    week = col("week_start")
    window = Window.partitionBy(*series_keys).orderBy(week)
    fill_start = (
        week
        if start is None
        else when(row_number().over(window) == 1, start).otherwise(week)
    )
    fill_end = coalesce(
        date_sub(lead(week).over(window), 7), week if end is None else end
    )
    is_observed_week = col("_week") == week
    count_cols = [
        name for name in weekly.columns if name not in (*series_keys, "week_start")
    ]
    return (
        weekly.withColumns({"_since": fill_start, "_until": fill_end})
        .withColumn("_week", explode(date_sequence("_since", "_until", step=7)))
        .select(
            *series_keys,
            col("_week").alias("week_start"),
            *(
                when(is_observed_week, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def accumulate_changes(
    df: DataFrame, series_keys: Sequence[str], date_col: str, end: Column, step: int = 1
) -> DataFrame:
    """Convert dated deltas into running totals, forward-filled every ``step`` days through ``end``.

    All columns other than the keys and date hold deltas. Each becomes its running total, and ``<name>_change``
    holds that date's delta. Dates on which the first running total is not positive are omitted. An interval
    of any length therefore needs only two input rows instead of one per day.
    """
    delta_cols = [name for name in df.columns if name not in (*series_keys, date_col)]
    window = Window.partitionBy(*series_keys).orderBy(date_col)
    running_sums = {name: F.sum(name).over(window) for name in delta_cols}
    deltas = {f"{name}_change": name for name in delta_cols}
    fill_end = least(date_sub(lead(date_col).over(window), step), end)
    return (
        add_up(df, [*series_keys, date_col])
        .select(
            *series_keys,
            *alias_columns(_since=date_col, _until=fill_end, **running_sums, **deltas),
        )
        .where((col(delta_cols[0]) > 0) & (col("_since") <= col("_until")))
        .withColumn(date_col, explode(date_sequence("_since", "_until", step)))
        .withColumns(
            {
                name: when(col(date_col) == col("_since"), col(name)).otherwise(0)
                for name in deltas
            }
        )
        .select(*series_keys, date_col, *running_sums, *deltas)
    )

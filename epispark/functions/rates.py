"""Rates and means for reporting. A zero or null denominator gives null, and ties round away from zero."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide

from epispark.functions.columns import ColumnOrName, column

# Digits beyond this precision are floating-point noise that depends on summation order.
_RELIABLE_DECIMALS = 10


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    decimals: int | None = None,
    per: int = 1,
) -> Column:
    """Return ``numerator / denominator``, scaled by ``per``.

    Multiplying first leaves a single division, so exact ties are preserved and round correctly.
    """
    quotient = try_divide(column(numerator) * float(per), denominator)
    return quotient if decimals is None else F.round(quotient, decimals)


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(numerator, denominator, decimals, per=100)


def per_100k(
    cases: ColumnOrName, population: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return the case rate per 100,000 population."""
    return ratio(cases, population, decimals, per=100_000)


def percent_of_group(
    count_col: str, group_cols: Sequence[str], decimals: int | None = None
) -> Column:
    """Return ``count_col`` as a percentage of its total per ``group_cols`` group. For use on aggregated rows."""
    return percent(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)), decimals
    )


def rounded_mean(value: ColumnOrName, decimals: int = 1) -> Column:
    """Aggregate function: average the non-null values, rounding consistently regardless of partitioning."""
    return F.round(F.round(avg(value), _RELIABLE_DECIMALS), decimals)

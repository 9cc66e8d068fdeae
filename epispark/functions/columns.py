"""Column helpers for the predicates and aggregations used in reports."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct, when

ColumnOrName = Column | str
# A boolean column or a SQL predicate string, as accepted by ``DataFrame.where``.
Condition = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so that dots are literal. A Column is returned unchanged."""
    return (
        expr("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def holds(condition: Condition) -> Column:
    """Convert a condition to a boolean Column."""
    return expr(condition) if isinstance(condition, str) else condition


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column(value).alias(name) for name, value in columns.items()]


def row_count(name: str) -> Column:
    """Aggregate function: count all rows."""
    return expr("count(*)").alias(name)


def counts(**conditions: Condition) -> list[Column]:
    """Aggregate function: count the rows that match each condition."""
    return [
        count_if(holds(condition)).alias(name) for name, condition in conditions.items()
    ]


def sums(*names: str) -> list[Column]:
    """Aggregate function: sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Condition, amount: ColumnOrName) -> Column:
    """Aggregate function: sum ``amount`` over the rows that match the condition, or 0 if none match."""
    return F.sum(when(holds(condition), column(amount)).otherwise(0))


def indicator(condition: Condition) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(holds(condition), 1).otherwise(0)


def count_true(conditions: Iterable[Condition]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(operator.add, map(indicator, conditions), lit(0))


def any_of(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with OR, returning false if none are given."""
    return reduce(operator.or_, map(holds, conditions), lit(False))


def present(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return reduce(operator.and_, (column(value).isNotNull() for value in columns))


def is_not_in(value: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Return true where the value is not in ``allowed``, and null for null input."""
    return ~column(value).isin(*allowed)


def first_match(
    labels: Mapping[str, Condition], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (first_label, first_condition), *remaining_branches = labels.items()
    case_expr = when(holds(first_condition), first_label)
    for label, condition in remaining_branches:
        case_expr = case_expr.when(holds(condition), label)
    return case_expr.otherwise(otherwise)


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into ``rows``, whose keys name the output columns. For use in ``select``."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))

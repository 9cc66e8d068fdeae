"""Deduplicating, grouping and joining by key.

Spark sorts by the first eight bytes of a key and compares whole rows only on a tie. Record ids such as
'CS-0000012345' share their leading bytes, so every comparison would tie. The windows and joins here
therefore prepend a sort prefix: the last eight bytes of a string id, which also keeps sequential ids in
order, or a hash of any other key. The full key follows, so prefix collisions do not affect results.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, desc, expr, row_number, xxhash64

from epispark.functions.columns import ColumnOrName

FILE_ORDER = ("row_no",)
ARRIVAL_ORDER = ("received_at", "row_no")


def latest_first() -> list[Column]:
    """Return sort expressions for descending arrival order."""
    return [desc(name) for name in ARRIVAL_ORDER]


def with_sort_prefix(df: DataFrame, *key: str) -> DataFrame:
    """Add the sort prefix as a helper column so that successive operations on the key share one shuffle."""
    prefix_col = _prefix_name(key)
    return (
        df
        if prefix_col in df.columns
        else df.withColumn(prefix_col, _sort_prefix(df, key))
    )


def without_sort_prefix(df: DataFrame, *key: str) -> DataFrame:
    """Drop the column added by ``with_sort_prefix``."""
    return df.drop(_prefix_name(key))


def select_by_id(
    df: DataFrame, key: str, alias: str, *columns: ColumnOrName
) -> DataFrame:
    """Select the id as ``alias`` along with ``columns``, preserving the partitioning from ``with_sort_prefix``."""
    prefix = col(_prefix_name([key])).alias(_prefix_name([alias]))
    return with_sort_prefix(df, key).select(prefix, col(key).alias(alias), *columns)


def prefixed_key(df: DataFrame, key: Sequence[str]) -> list[ColumnOrName]:
    """Prepend the sort prefix to the key columns, reusing the ``with_sort_prefix`` column if present."""
    if (prefix_col := _prefix_name(key)) in df.columns:
        return [prefix_col, *key]
    return list(key) if _is_integral_key(df, key) else [_sort_prefix(df, key), *key]


def window_by_key(df: DataFrame, key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the key and its sort prefix."""
    return Window.partitionBy(*prefixed_key(df, key))


def keep_top_n(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle: each input partition emits at most
    ``n`` rows per key, so even a heavily skewed key never sends all of its rows to one task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(window_by_key(df, key).orderBy(*order))
    )
    return ranked.where(f"{rank_col} <= {n:d}")


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName] = FILE_ORDER
) -> DataFrame:
    """Deduplicate to the first row per key, using the group limit in ``keep_top_n``. Null keys compare equal."""
    return keep_top_n(df, key, order, 1, "_occurrence").drop("_occurrence")


def group_for_join(df: DataFrame, key: str) -> GroupedData:
    """Group by an id so that the result is already partitioned for ``join_on_id``."""
    return with_sort_prefix(df, key).groupBy(_prefix_name([key]), key)


def join_on_id(
    left: DataFrame, right: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join using a sort prefix, which is faster on long ids and reuses ``with_sort_prefix`` partitioning."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if _is_integral_key(left, key) or any(
        left_types[name] != right_types[name] for name in key
    ):
        return left.join(right, list(key), how)
    prefix_col = _prefix_name(key)
    joined = with_sort_prefix(left, *key).join(
        with_sort_prefix(right, *key), [prefix_col, *key], how
    )
    return joined if prefix_col in left.columns else joined.drop(prefix_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        operator.and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _is_integral_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the key is a single bigint column, which fits in eight bytes and needs no prefix."""
    return len(key) == 1 and (key[0], "bigint") in df.dtypes


def _sort_prefix(df: DataFrame, key: Sequence[str]) -> Column:
    if len(key) == 1 and (key[0], "string") in df.dtypes:
        return expr(f"substr(binary(`{key[0]}`), -8)")
    return xxhash64(*key)


def _prefix_name(key: Sequence[str]) -> str:
    return "_prefix_" + "_".join(key)

"""Skew-resistant joins and window aggregations.

Two session settings tune these operators. Both affect only how work is distributed, never the result.

``spark.epispark.hotKeyRows``
    A key with more rows than this is split across tasks.
``spark.epispark.broadcastBytes``
    A lookup table is broadcast if its measured size does not exceed this.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from epispark.functions.columns import ColumnOrName, alias_columns
from epispark.operators.keys import window_by_key, join_on_id, null_safe_join
from epispark.session import shuffle_parallelism
from epispark.sources.workspace import checkpoint, checkpoint_and_count

HOT_KEY_ROWS_SETTING = "spark.epispark.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.epispark.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_SETTING: 100_000, BROADCAST_BYTES_SETTING: 32 * 1024 * 1024}

# A key outside the top 10,000 holds under 0.01% of the rows and gets no skew handling.
_MAX_HOT_KEYS = 10_000
_SAMPLE_ROWS_PER_HOT_KEY = 100
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000
# This many keys per 64-bit word, at three bits per key, gives a Bloom filter false positive rate of about 1%.
_KEYS_PER_WORD = 4

Transform = Callable[[DataFrame], DataFrame]


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return xxhash64(*key).isin(*self.hashes)


def find_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    max_rows: float = math.inf,
    derive: Transform = lambda sample: sample,
) -> HotKeys:
    """Detect hot keys by sampling, unless ``max_rows``, a known upper bound on rows per key, rules them out.

    Detection only affects routing: a misclassified key is still processed correctly by the other path. It can
    therefore run on a cheaper proxy, such as the raw source table. If the keys are expensive to compute, pass
    ``derive`` to compute them for the sampled rows only.
    """
    threshold = _get_int_setting(rows, HOT_KEY_ROWS_SETTING)
    if max_rows <= threshold:
        return HotKeys()
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        derive(rows.sample(fraction, seed=0))
        .groupBy(xxhash64(*key).alias("hash"))
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return HotKeys(tuple(row.hash for row in top_keys))


def route_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    ordinary: Transform,
    split: Transform,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``split`` to rows with hot keys and ``ordinary`` to the rest. The transforms must be equivalent.

    If ``hot`` is omitted, ``rows`` is sampled first, so it should be cheap to scan more than once.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return ordinary(rows)
    is_hot = hot.include(key)
    return ordinary(rows.where(~is_hot)).unionByName(split(rows.where(is_hot)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup with few rows per key, salting hot keys. Supports inner and left join types.

    Hot-key rows are salted by a hash of ``spread_by``, which should vary within each key, and matching lookup
    rows are replicated to every salt bucket. The salt is deterministic across task retries.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"copying rows would change the result of a {how} join")
    hot = find_hot_keys(rows, [key]) if hot is None else hot
    if not hot:
        return join_on_id(rows, lookup, key, how=how)
    n_buckets = min(
        _BUCKETS_PER_TASK * shuffle_parallelism(rows.sparkSession), _MAX_BUCKETS
    )
    is_hot = hot.include([key])
    salted = rows.withColumn(
        "_piece", when(is_hot, pmod(F.hash(spread_by), n_buckets)).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, n_buckets - 1).otherwise(0))
    replicated_lookup = lookup.withColumn("_piece", explode(salt_values))
    return join_on_id(salted, replicated_lookup, key, "_piece", how=how).drop("_piece")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: tuple[str, str],
    max_rows: float = math.inf,
) -> DataFrame:
    """Inner join with skew handling on both sides. ``spread_by`` names the left and right columns to salt by."""
    hot_left, hot_right = (
        find_hot_keys(side, [key], max_rows) for side in (left, right)
    )
    return route_hot_keys(
        right,
        [key],
        ordinary=lambda df: salted_join(
            left, df, key, spread_by=spread_by[0], hot=hot_left
        ),
        split=lambda df: salted_join(
            df, left, key, spread_by=spread_by[1], hot=hot_right
        ),
        hot=hot_right,
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits the broadcast limit, and fall back to ``salted_join`` otherwise.

    This avoids shuffling wide rows when the lookup is typically small. ``lookup`` should be cheap to scan twice.
    Pass ``spread_by=None`` when the key uniquely identifies the rows, leaving no column to salt by.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= _get_int_setting(rows, BROADCAST_BYTES_SETTING):
        return rows.join(broadcast(lookup), key, how)
    if spread_by is None:
        return join_on_id(rows, lookup, key, how=how)
    return salted_join(rows, lookup, key, how, spread_by=spread_by)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, key: str, n_lookup_rows: int
) -> DataFrame:
    """Filter ``rows`` to keys present in ``lookup``, allowing false positives, without shuffling ``rows``.

    The lookup keys are broadcast as a Bloom filter, sized from ``n_lookup_rows`` and capped at the broadcast limit.
    """
    n_words = max(
        1,
        min(16 * n_lookup_rows, _get_int_setting(rows, BROADCAST_BYTES_SETTING) // 16),
    )
    word_index = pmod(shiftright(xxhash64(key), 6), lit(n_words)).alias("_word")
    mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bloom_filter = lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return joined.where(col("_bits").bitwiseAND(mask) != 0).drop("_word", "_bits")


@dataclass(frozen=True)
class KeyBits:
    """A Bloom filter over values of ``key``, with its size capped at the broadcast limit."""

    key: str
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, key: str, hashes: DataFrame) -> "KeyBits":
        """Eagerly build the filter from the ``hash`` column, which holds the ``xxhash64`` of each key value."""
        hashes, n_keys = checkpoint_and_count(hashes.select("hash"))
        n_words = max(
            1,
            min(
                n_keys // _KEYS_PER_WORD,
                _get_int_setting(hashes, BROADCAST_BYTES_SETTING) // 16,
            ),
        )
        word_index, mask = _word_and_bits("hash", n_words)
        return cls(
            key,
            n_words,
            checkpoint(hashes.groupBy(word_index).agg(bit_or(mask).alias("_bits"))),
        )

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a membership flag without shuffling ``rows``. False positives are possible, false negatives are not."""
        word_index, mask = _word_and_bits(f"xxhash64(`{self.key}`)", self.n_words)
        joined = rows.select("*", word_index).join(
            broadcast(self.words), "_word", "left"
        )
        return joined.withColumn(
            flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("_word", "_bits")


def _word_and_bits(hash_sql: str, n_words: int) -> tuple[Column, Column]:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(f"pmod(shiftright({hash_sql}, 18), {n_words:d})").alias("_word"), expr(
        mask_sql
    )


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, equivalent to a window aggregation.

    Hot-key rows are not shuffled. Their aggregates are joined back by broadcast, which is safe because there
    is one aggregate row per hot key and the number of hot keys is bounded.
    """

    def add_via_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: agg.over(window_by_key(df, key)) for name, agg in aggregates.items()}
        )

    def add_via_broadcast(df: DataFrame) -> DataFrame:
        return null_safe_join(
            df, broadcast(df.groupBy(*key).agg(*alias_columns(**aggregates))), key
        )

    return route_hot_keys(rows, key, add_via_window, add_via_broadcast, hot)


def running_totals(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, ColumnOrName],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute running totals within groups of any size.

    For each entry of ``amounts``, which must not be null, this adds ``<name>``, the sum up to and including
    the current row, and ``<name>_total``, the sum over all rows of the key.
    """

    def add_via_window(df: DataFrame) -> DataFrame:
        key_window = window_by_key(df, key)
        running_window = key_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        totals = {
            f"{name}_total": F.sum(amount).over(key_window)
            for name, amount in amounts.items()
        }
        return df.withColumns(running_sums | totals)

    add_via_range_partitions = partial(
        split_running_totals, key=key, order=order, amounts=amounts
    )
    return route_hot_keys(rows, key, add_via_window, add_via_range_partitions, hot)


def split_running_totals(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Compute ``running_totals`` for rows known to belong to hot keys.

    Range partitioning splits each key into chunks, and a checkpoint keeps the boundaries stable. Only the chunk
    subtotals are sent to one task; each chunk's running sum is then offset by the total of the preceding chunks.
    """
    chunk_id = struct(spark_partition_id().alias("part"), struct(*key).alias("key"))
    chunked = checkpoint(
        rows.repartitionByRange(*key, *order).withColumn("_stretch", chunk_id)
    )

    key_window = Window.partitionBy("_stretch.key")
    chunk_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets, running_sums = {}, {}
    for name, amount in amounts.items():
        offsets[f"_before_{name}"] = F.sum(name).over(
            key_window.orderBy("_stretch.part")
        ) - col(name)
        offsets[f"{name}_total"] = F.sum(name).over(key_window)
        running_sums[name] = col(f"_before_{name}") + F.sum(amount).over(chunk_window)

    subtotals = chunked.groupBy("_stretch").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return (
        chunked.join(
            subtotals.select("_stretch", *alias_columns(**offsets)), "_stretch"
        )
        .withColumns(running_sums)
        .drop("_stretch", *(f"_before_{name}" for name in amounts))
    )

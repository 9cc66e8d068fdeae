"""Contiguous, size-balanced sharding based on global prefix sums. Uses only DataFrame functions."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from epispark.functions.columns import ColumnOrName, column, alias_columns
from epispark.llm.frames import (
    DOCUMENT_KEYS,
    select_keyed_text,
    unnest_columns,
    nest_columns,
    text_or_empty,
)
from epispark.sources.workspace import checkpoint

# Caps the tasks per job and the partition boundaries sent to each task. A larger corpus gets larger partitions.
_MAX_PARTITIONS = 100_000
# Large enough to amortize task startup, and just under a whole number to avoid a tiny trailing chunk.
CHUNKS_PER_PARTITION = 2.8


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for its separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[ColumnOrName] = ("doc_id",),
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Add each row's ``shard``, along with its zero-based ``slot`` and ``byte_offset`` within that shard.

    Rows are sorted by ``order``, their total size is split into ``n_shards`` equal ranges, and each row is assigned
    by its midpoint. A shard's size therefore differs from the mean by at most the largest row, and a row larger
    than a shard can leave a shard empty. ``size`` defaults to ``text_size()``, and null sizes count as 0.

    Nulls sort first. Rows that tie in ``order``, including duplicates, get consecutive slots, smallest first.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    with_offsets = _with_cumulative_sizes(
        df, order, text_size() if size is None else size
    )
    with_offsets = with_offsets.withColumn("shard", _shard_by_midpoint(n_shards))
    shard_starts = with_offsets.groupBy("shard").agg(
        *alias_columns(first_rank=F.min("rank"), first_byte=F.min("before"))
    )
    position_columns = {
        "slot": col("rank") - col("first_rank"),
        "byte_offset": col("before") - col("first_byte"),
    }
    return unnest_columns(
        with_offsets.join(broadcast(shard_starts), "shard").withColumns(
            position_columns
        ),
        "shard",
        *position_columns,
    )


def with_prefix_sums(
    df: DataFrame, order: Sequence[ColumnOrName], size: ColumnOrName, name: str
) -> DataFrame:
    """Add the column ``name``: the exclusive prefix sum of ``size`` over rows sorted by ``order``."""
    return unnest_columns(
        _with_cumulative_sizes(df, order, size).select(
            "row", col("before").alias(name)
        ),
        name,
    )


def partition_by_size(docs: DataFrame, partition_bytes: float) -> DataFrame:
    """Range-partition and sort ``doc_id`` and ``text`` by id, into partitions of about ``partition_bytes``.

    The ``stretch`` column holds the partition index. Unlike sampled range partitioning, the boundaries depend only
    on the documents, so the partitions and any output built from them are the same in every run.
    """
    texts = select_keyed_text(docs)
    sizes = checkpoint(texts.select(*DOCUMENT_KEYS, text_size().alias("size")))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    n_partitions = min(math.ceil(total_bytes / partition_bytes), _MAX_PARTITIONS)
    boundaries = []
    if n_partitions > 1:
        by_partition = _with_cumulative_sizes(sizes, DOCUMENT_KEYS, "size").groupBy(
            _shard_by_midpoint(n_partitions)
        )
        first_rows = (
            by_partition.agg(F.min("row").alias("first"))
            .agg(sort_array(collect_list("first")))
            .first()[0]
        )
        boundaries = [
            {name: row[name] for name in DOCUMENT_KEYS} for row in first_rows[1:]
        ]
    return (
        texts.withColumn("stretch", _find_partition_index(boundaries))
        .repartitionById(len(boundaries) + 1, "stretch")
        .sortWithinPartitions(*DOCUMENT_KEYS)
        .drop("row_key")
    )


def _with_cumulative_sizes(
    df: DataFrame, order: Sequence[ColumnOrName], size: ColumnOrName
) -> DataFrame:
    """Nest the input under ``row`` and add ``size``, ``rank``, the prefix sum ``before`` and the ``total`` size.

    Rows are range-partitioned, splitting ties if needed, and checkpointed to keep the partitioning stable. Only the
    per-partition totals go through a single task. Each partition then offsets its running sum by the preceding totals.
    """
    sort_keys = {f"key_{index}": key for index, key in enumerate(order)}
    sort_columns = [*sort_keys, "size", "tie"]
    row_size = coalesce(column(size).cast("long"), lit(0))
    keyed = nest_columns(
        df, **sort_keys, size=row_size, tie=monotonically_increasing_id()
    )
    partitioned = checkpoint(
        keyed.repartitionByRange(*sort_columns).withColumn("part", spark_partition_id())
    )

    partition_totals = partitioned.groupBy("part").agg(
        *alias_columns(size=F.sum("size"), rows=count("*"))
    )
    totals_window = Window.orderBy("part")
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("size").over(totals_window) - col("size")).alias("before"),
        (F.sum("rows").over(totals_window) - col("rows")).alias("rank"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    row_window = (
        Window.partitionBy("part")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(partition_offsets), "part").withColumns(
        {
            "before": col("before") + F.sum("size").over(row_window) - col("size"),
            "rank": col("rank") + row_number().over(row_window) - 1,
        }
    )


def _shard_by_midpoint(n_shards: int) -> Column:
    shard = expr(
        f"(CAST(2 * before + size AS DECIMAL(20)) * {n_shards:d}) DIV greatest(2 * total, 1)"
    )
    return least(shard, lit(n_shards - 1)).cast("int")


def _find_partition_index(boundaries: list[dict]) -> Column:
    """Binary search the sorted ``boundaries`` to count those less than or equal to the document's key."""
    boundary_array = from_json(
        lit(json.dumps(boundaries)), "array<struct<doc_id: long, row_key: long>>"
    )
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= struct(*DOCUMENT_KEYS),
            index + step,
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)

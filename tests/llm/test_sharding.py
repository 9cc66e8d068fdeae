from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from epispark.llm.sharding import assign_shards, partition_by_size, with_prefix_sums
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)

ROWS = [(7 * i % 300, random_text(i, i % 90)) for i in range(300)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("n_shards", [1, 16, 1_000])
def test_assigns_rows_to_shards_in_order_by_byte_midpoint(spark, at_scale, n_shards):
    sizes = sort_rows((doc_id, len((text or "").encode()) + 1) for doc_id, text in ROWS)
    total = sum(size for _, size in sizes)
    prefix_sum = 0
    slots = Counter()
    offsets = Counter()
    expected = []
    for doc_id, size in sizes:
        shard = (2 * prefix_sum + size) * n_shards // (2 * total)
        expected.append((shard, slots[shard], offsets[shard], doc_id))
        prefix_sum, slots[shard], offsets[shard] = (
            prefix_sum + size,
            slots[shard] + 1,
            offsets[shard] + size,
        )
    sharded = assign_shards(with_clashing_columns(documents(spark, ROWS)), n_shards)
    assert as_tuples(sharded, "shard", "slot", "byte_offset", "doc_id") == expected
    first_row = sharded.first()
    assert all(
        first_row[name] == f"own {name}" for name in CLASHING_COLUMNS if name != "Shard"
    )


def test_rows_with_identical_sort_keys_are_distributed_evenly(spark, at_scale):
    sharded = assign_shards(documents(spark, [(1, "same")] * 64), 4)
    assert as_tuples(sharded, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(16)
    ]


def test_prefix_sums_treat_null_as_zero_and_avoid_32_bit_overflow(spark):
    df = spark.createDataFrame(
        [("b", None), ("a", 1 << 40), ("c", 5), ("d", 1)], "name string, n long"
    )
    prefix_sums = with_prefix_sums(df, ["name"], "n", "start")
    assert as_tuples(prefix_sums, "name", "start") == [
        ("a", 0),
        ("b", 1 << 40),
        ("c", 1 << 40),
        ("d", (1 << 40) + 5),
    ]


def test_partition_by_size_yields_one_ordered_range_per_partition(spark):
    rows = (
        partition_by_size(documents(spark, ROWS), 20_000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [(row.doc_id,) for row in rows] == sort_rows((doc_id,) for doc_id, _ in ROWS)
    assert all(row.task == row.stretch for row in rows) and rows[-1].stretch > 4


def test_empty_input_returns_no_shards(spark):
    sharded = assign_shards(documents(spark, []), 16)
    assert sharded.collect() == [] and sharded.columns == [
        "doc_id",
        "text",
        "shard",
        "slot",
        "byte_offset",
    ]

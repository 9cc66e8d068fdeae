"""Test that skew-aware operators match plain joins and windows and distribute hot keys across partitions."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from epispark.operators.keys import join_on_id
from epispark.operators.skew import (
    find_hot_keys,
    lookup_join,
    running_totals,
    salted_join,
    with_group_aggregates,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark) -> DataFrame:
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('k', id % 400) END"
    return spark.range(3_000, numPartitions=4).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(200).selectExpr(
        "if(id = 0, 'hot', concat('k', id)) AS key", "id AS detail"
    )


def count_partitions_with_hot_key(df: DataFrame) -> int:
    return len(
        {
            partition_id
            for partition_id, row in df.select(
                spark_partition_id(), struct("*")
            ).collect()
            if row.key == "hot"
        }
    )


def test_finds_hot_keys_including_null(skewed, at_scale):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {row.key for row in skewed.where(hot_keys.include(["key"])).collect()} == {
        "hot",
        None,
    }


def test_small_tables_have_no_hot_keys(skewed):
    assert not find_hot_keys(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, at_scale, how):
    assert_same_rows(
        salted_join(skewed, lookup, "key", how, spread_by="id"),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup, at_scale):
    assert count_partitions_with_hot_key(skewed.join(lookup, "key")) == 1
    assert (
        count_partitions_with_hot_key(
            salted_join(skewed, lookup, "key", spread_by="id")
        )
        == 3
    )


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError):
        salted_join(skewed, lookup, "key", "full", spread_by="id")


def test_lookup_is_broadcast_only_below_size_threshold(skewed, lookup, request, capsys):
    lookup_join(skewed, lookup, "key", spread_by="id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    request.getfixturevalue("at_scale")
    lookup_join(skewed, lookup, "key", spread_by="id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_join_on_id_handles_mixed_int_and_bigint_keys(spark):
    assert (
        join_on_id(
            spark.range(5), spark.range(5).selectExpr("int(id) AS id"), "id"
        ).count()
        == 5
    )


def test_group_aggregates_match_window_function(skewed, at_scale):
    result_df = with_group_aggregates(skewed, ["key"], {"least": F.min("id")})
    assert_same_rows(
        result_df,
        skewed.withColumn("least", F.min("id").over(Window.partitionBy("key"))),
    )
    assert count_partitions_with_hot_key(result_df) > 1


def test_running_totals_match_window_function(skewed, at_scale):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", F.sum("id").over(key_window.orderBy("id")), F.sum("id").over(key_window)
    )
    result_df = running_totals(skewed, ["key"], ["id"], {"so_far": "id"})
    assert_same_rows(result_df.select("id", "so_far", "so_far_total"), expected_df)
    assert count_partitions_with_hot_key(result_df) > 1


def test_skew_handling_is_deterministic_under_task_retries(skewed, lookup, at_scale):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    def apply_skew_operators(df: DataFrame) -> DataFrame:
        return salted_join(
            running_totals(df, ["key"], ["id"], {"so_far": "id"}),
            lookup,
            "key",
            spread_by="id",
        )

    assert_same_rows(
        apply_skew_operators(
            skewed.mapInArrow(fail_at_end_of_first_attempt, skewed.schema)
        ),
        apply_skew_operators(skewed),
    )

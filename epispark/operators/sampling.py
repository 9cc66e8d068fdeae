"""Reproducible stratified sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    lit,
    row_number,
    sha2,
    struct,
    substring,
)

from epispark.functions.columns import row_count
from epispark.operators.keys import join_on_id

# A prefix of three hex digits splits each stratum into 4,096 blocks of roughly equal size.
_BLOCK_DIGITS = 3


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], rate: float, salt: str
) -> DataFrame:
    """Sample a fraction ``rate`` (rounded up) of each stratum, taking the lowest SHA-256 of ``salt`` plus key.

    ``key`` must be unique. To avoid sorting entire strata, rows are bucketed into blocks by digest prefix.
    Block counts give each block's offset, and only blocks that overlap the sample are ranked, independently.
    """
    if not 0 < rate <= 1:
        raise ValueError("the rate must be above 0 and at most 1")
    digest = sha2(concat(lit(salt), key), 256)
    block = struct(
        substring("digest", 1, _BLOCK_DIGITS).alias("digits"),
        struct(*strata).alias("stratum"),
    )
    hashed = df.withColumn("digest", digest).select(key, "digest", block.alias("block"))
    stratum_window = Window.partitionBy("block.stratum")
    sampled_blocks = (
        hashed.groupBy("block")
        .agg(row_count("size"))
        .withColumns(
            {
                "stratum_size": F.sum("size").over(stratum_window),
                "before": F.sum("size").over(stratum_window.orderBy("block.digits"))
                - col("size"),
            }
        )
        .withColumn(
            "sample_size",
            ceil(col("stratum_size") * lit(Decimal(str(rate)))).cast("long"),
        )
        .where("before < sample_size")
    )
    block_window = Window.partitionBy("block").orderBy("digest")
    return (
        join_on_id(hashed, sampled_blocks, "block")
        .withColumn("rank", col("before") + row_number().over(block_window))
        .where("rank <= sample_size")
        .select(key, "block.stratum.*", "stratum_size", "sample_size")
        .withColumn("sample_weight", col("stratum_size") / col("sample_size"))
    )

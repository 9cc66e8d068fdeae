"""Approximate aggregations with bounded error that avoid shuffling every case id in the contact feed."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from epispark.functions.columns import (
    first_match,
    alias_columns,
    present,
    row_count,
    sums,
)
from epispark.functions.dates import epi_week, strict_date
from epispark.operators.shapes import add_up, scalar_aggregate
from epispark.sources.workspace import checkpoint


def distinct_cases_by_period(raw_contacts: DataFrame, precision: int = 13) -> DataFrame:
    """Count contact rows and estimate distinct cases per exposure setting: by week, by year and overall.

    Weekly HyperLogLog sketches with ``2 ** precision`` registers are merged to cover the longer periods.
    The default gives a standard error of about 1.2%.
    """
    week = epi_week("contact_date")
    period_level = first_match(
        {"all": "epi_year IS NULL", "year": "epi_week_num IS NULL"}, otherwise="week"
    )
    group_cols = ["exposure_setting", "epi_year", "epi_week_num"]
    return (
        raw_contacts.withColumn("contact_date", strict_date("contact_date"))
        .where(present("case_id", "contact_date"))
        .groupBy(
            "exposure_setting",
            *alias_columns(epi_year=week["epi_year"], epi_week_num=week["epi_week_num"])
        )
        .agg(
            row_count("contact_rows"),
            hll_sketch_agg(xxhash64("case_id"), precision).alias("sketch"),
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            *sums("contact_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cases")
        )
        .select(period_level.alias("period_level"), "*")
    )


def heavy_hitters(df: DataFrame, key: str, tolerance: float = 0.0001) -> DataFrame:
    """Find the most frequent non-null keys, with ``approx_rows`` and the exact ``total_rows``.

    Estimates undercount by less than ``tolerance`` times the total and never overcount. All keys with a
    relative frequency of at least ``2 * tolerance`` are reported, and none below ``tolerance``.

    Each task keeps a Misra-Gries summary of ``1 / tolerance`` counters, and only the summaries are shuffled.
    """
    capacity = math.ceil(1 / tolerance)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, n_rows = None, 0
        for batch in batches:
            n_rows += batch.num_rows
            batch_counts = pa.table(
                pc.value_counts(batch[0]).flatten(), names=[key, "approx_rows"]
            )
            merged = pa.concat_tables(
                [batch_counts] if summary is None else [summary, batch_counts]
            )
            summary = merged.group_by(key, use_threads=False).aggregate(
                [("approx_rows", "sum")]
            )
            counters = summary["approx_rows_sum"]
            if len(counters) > capacity:
                counters = pc.subtract(counters, counters.sort("descending")[capacity])
            summary = pa.table({key: summary[key], "approx_rows": counters}).filter(
                pc.greater(counters, 0)
            )
        if summary is not None:
            yield from summary.to_batches()
            # Emit the partition's row count under a null sentinel key.
            yield pa.record_batch([[None], [n_rows]], schema=summary.schema)

    keys = df.select(key).where(present(key))
    summaries = keys.mapInArrow(
        summarize_partition,
        keys.withColumn("approx_rows", lit(None).cast("long")).schema,
    )
    estimates = checkpoint(add_up(summaries, [key]))
    total_rows = scalar_aggregate(
        estimates.where(col(key).isNull()), F.sum("approx_rows")
    )
    return estimates.withColumn("total_rows", total_rows).where(
        present(key) & (col("approx_rows") / col("total_rows") >= tolerance)
    )

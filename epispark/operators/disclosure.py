"""Disclosure control for external releases of case-level data, enforcing k-anonymity on the quasi-identifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, explode, least, lit, sequence, when

from epispark.functions.columns import alias_columns, present, row_count, sum_where
from epispark.operators.shapes import add_up
from epispark.operators.skew import split_running_totals
from epispark.session import shuffle_parallelism
from epispark.sources.workspace import checkpoint

QUASI_IDENTIFIERS = (
    "disease_name",
    "report_month",
    "jurisdiction_id",
    "age_group",
    "sex",
    "race_ethnicity",
)
OUTCOMES = ("hospitalized", "died")
# The fields to suppress in small cells, in order.
SUPPRESSION_ORDER = QUASI_IDENTIFIERS[:0:-1]

_RECORDS_PER_CHUNK = 10_000


def suppress_small_cells(
    cases: DataFrame, min_cases: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return releasable ``cases`` counts by quasi-identifiers and outcomes, along with suppression metrics.

    Each step suppresses one more field in quasi-identifier groups smaller than ``min_cases``; groups that remain
    too small are withheld. Identical cases are pre-aggregated, so with cleaned codes a group has at most 16 rows.
    """
    cases_with_month = cases.withColumn(
        "report_month", date_format("report_date", "yyyy-MM")
    )
    cells = cases_with_month.groupBy(*QUASI_IDENTIFIERS, *OUTCOMES).agg(
        row_count("cases")
    )

    def with_group_size(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "alike", F.sum("cases").over(Window.partitionBy(*QUASI_IDENTIFIERS))
        )

    is_small_cell = col("alike") < min_cases
    for field in SUPPRESSION_ORDER:
        suppressed_count = when(is_small_cell & present(field), col("cases")).otherwise(
            0
        )
        updates = {
            f"{field}_suppressed": suppressed_count,
            field: when(~is_small_cell, col(field)),
        }
        cells = add_up(
            with_group_size(cells).withColumns(updates).drop("alike"),
            QUASI_IDENTIFIERS + OUTCOMES,
        )
    cells = checkpoint(with_group_size(cells))
    totals = {
        f"{field}_suppressed": F.sum(f"{field}_suppressed")
        for field in SUPPRESSION_ORDER
    }
    totals |= {
        "cases_withheld": sum_where(is_small_cell, "cases"),
        "cases_released": sum_where(~is_small_cell, "cases"),
    }
    metrics = cells.agg(*alias_columns(**totals)).fillna(0).first().asDict()
    return (
        cells.where(~is_small_cell).select(*QUASI_IDENTIFIERS, *OUTCOMES, "cases"),
        metrics,
    )


def expand_to_records(cells: DataFrame) -> DataFrame:
    """Expand ``cases`` counts to one row per case. ``record_no`` follows the sorted values, so it leaks nothing."""
    offsets = split_running_totals(
        cells.withColumn("all", lit(0)),
        ["all"],
        QUASI_IDENTIFIERS + OUTCOMES,
        {"last": "cases"},
    )
    chunk_starts = sequence(
        col("last") - col("cases") + 1, col("last"), lit(_RECORDS_PER_CHUNK)
    )
    record_numbers = sequence(
        "first", least("last", col("first") + _RECORDS_PER_CHUNK - 1)
    )
    chunks = offsets.withColumn("first", explode(chunk_starts)).repartition(
        shuffle_parallelism(cells.sparkSession), "first"
    )
    return chunks.select(
        explode(record_numbers).alias("record_no"), *QUASI_IDENTIFIERS, *OUTCOMES
    )

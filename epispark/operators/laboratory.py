"""Laboratory surveillance: test positivity, turnaround times and concordance with case classification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from epispark.definitions import NEGATIVE, POSITIVE
from epispark.functions.columns import (
    counts,
    first_match,
    alias_columns,
    present,
    row_count,
    sums,
)
from epispark.functions.dates import week_start
from epispark.functions.rates import percent, percent_of_group
from epispark.operators.distributions import describe
from epispark.operators.enrichment import with_lab_summary
from epispark.operators.keys import join_on_id

# Evidence categories in priority order; each case is assigned the first match.
LAB_EVIDENCE = {
    "positive": "any_positive = 1",
    "negative": "any_negative = 1",
    "inconclusive": "n_lab_tests > 0",
}


def weekly_positivity(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Compute test counts, cases tested and positivity among conclusive tests per disease and collection week.

    Tests are pre-aggregated to one row per case and week before the join. This limits skew from heavily
    tested cases and replaces a distinct count with a row count.
    """
    conclusive_tests = col("positive_tests") + col("negative_tests")
    case_week_counts = (
        labs.where(present("collection_date"))
        .groupBy("case_id", week_start("collection_date").alias("week_start"))
        .agg(
            row_count("tests"),
            *counts(positive_tests=POSITIVE, negative_tests=NEGATIVE),
        )
    )
    return (
        join_on_id(cases, case_week_counts, "case_id")
        .groupBy("disease_name", "week_start")
        .agg(
            *sums("tests"),
            row_count("cases_tested"),
            *sums("positive_tests", "negative_tests"),
        )
        .withColumn("positivity_pct", percent("positive_tests", conclusive_tests))
    )


def turnaround_times(labs: DataFrame) -> DataFrame:
    """Summarize days from collection to result per laboratory and test type. Negative durations count as missing."""
    days = datediff("result_date", "collection_date")
    durations = labs.withColumn("days", when(days >= 0, days))
    return describe(
        durations,
        "days",
        ["lab_name", "test_type"],
        percentiles=(50, 90),
        method="lowest",
    ).select(
        "lab_name",
        "test_type",
        *alias_columns(
            tests=col("n") + col("n_missing"),
            timed_tests="n",
            mean_days="mean",
            median_days="p50",
            p90_days="p90",
            max_days="max",
        ),
    )


def concordance(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Break down the cases of each disease and status by their strongest laboratory evidence."""
    return (
        with_lab_summary(cases, labs)
        .groupBy(
            "disease_name",
            "case_status",
            first_match(LAB_EVIDENCE, "untested").alias("lab_evidence"),
        )
        .agg(row_count("case_count"))
        .withColumn(
            "pct_of_status",
            percent_of_group("case_count", ["disease_name", "case_status"]),
        )
    )

"""Disease burden and performance by jurisdiction. Cases are aggregated before joining the jurisdiction lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    rank,
    sqrt,
    when,
    year,
)

from epispark.definitions import (
    CLOSURE_TARGET_DAYS,
    CONFIRMED,
    DIED,
    HOSPITALIZED,
    INVESTIGATION_CLOSED,
)
from epispark.functions.columns import (
    counts,
    holds,
    alias_columns,
    present,
    row_count,
    explode_rows,
    sums,
)
from epispark.functions.rates import per_100k, percent, ratio, rounded_mean
from epispark.operators.enrichment import with_contact_summary, with_lab_summary

_ATTRIBUTES = ("jurisdiction_name", "region", "population_2022")


def yearly_summary(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Compute counts, completeness and incidence per jurisdiction, year and disease, keeping unmatched jurisdictions."""
    return (
        cases.where(present("jurisdiction_id", "disease_name", "report_date"))
        .groupBy(
            "jurisdiction_id", year("report_date").alias("report_year"), "disease_name"
        )
        .agg(
            row_count("case_count"),
            *counts(
                hospitalized_count=HOSPITALIZED,
                death_count=DIED,
                confirmed_count=CONFIRMED,
            ),
            rounded_mean("completeness_score").alias("completeness_mean"),
        )
        .join(
            jurisdictions.select("jurisdiction_id", *_ATTRIBUTES),
            "jurisdiction_id",
            "left",
        )
        .withColumn("incidence_per_100k", per_100k("case_count", "population_2022", 2))
    )


def yearly_ranking(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Rank known jurisdictions within each year by unrounded incidence across all diseases."""
    rank_window = Window.partitionBy("report_year").orderBy(
        per_100k("case_count", "population_2022").desc()
    )
    return (
        cases.where(present("report_date"))
        .groupBy("jurisdiction_id", year("report_date").alias("report_year"))
        .agg(row_count("case_count"))
        .join(jurisdictions, "jurisdiction_id")
        .select("jurisdiction_id", *_ATTRIBUTES, "report_year", "case_count")
        .withColumn("incidence_per_100k", per_100k("case_count", "population_2022", 1))
        .withColumn("incidence_rank", rank().over(rank_window))
    )


def area_rollup(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Roll up yearly case counts and incidence per disease at jurisdiction, region and national level.

    Populations are summed before the join, so jurisdictions without cases stay in the denominator.
    """
    area_cols = ["area_level", "region", "area_jurisdiction"]
    null_string = lit(None).cast("string")
    rollup_levels = (
        (lit("jurisdiction"), "region", "jurisdiction_id"),
        (lit("region"), "region", null_string),
        (lit("national"), null_string, null_string),
    )
    area_lookup = jurisdictions.select(
        "jurisdiction_id",
        "population_2022",
        explode_rows(dict(zip(area_cols, values)) for values in rollup_levels),
    ).withColumn(
        "population", F.sum("population_2022").over(Window.partitionBy(*area_cols))
    )
    return (
        cases.where(present("disease_name", "report_date"))
        .groupBy(
            "jurisdiction_id", year("report_date").alias("report_year"), "disease_name"
        )
        .agg(row_count("case_count"), *counts(death_count=DIED))
        .join(area_lookup, "jurisdiction_id")
        .groupBy(*area_cols, "report_year", "disease_name")
        .agg(
            *sums("case_count", "death_count"), F.max("population").alias("population")
        )
        .withColumnRenamed("area_jurisdiction", "jurisdiction_id")
        .withColumn("incidence_per_100k", per_100k("case_count", "population"))
    )


def standardized_admissions(cases: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each jurisdiction's observed-to-expected hospital admission ratio, standardized by disease and age.

    Only cases with a known hospitalization status are included. The bounds use the square-root approximation
    of the Poisson confidence interval, at 95% by default.
    """
    stratum_window = Window.partitionBy("disease_name", "age_group")
    reference_rate = F.sum("admissions").over(stratum_window) / F.sum(
        "case_count"
    ).over(stratum_window)
    numerators = {
        "admission_ratio": col("admissions"),
        "lower_bound": greatest(sqrt("admissions") - z / 2, lit(0)) ** 2,
        "upper_bound": (sqrt(col("admissions") + 1) + z / 2) ** 2,
    }
    return (
        cases.where("hospitalized IN ('Y', 'N')")
        .groupBy("jurisdiction_id", "disease_name", "age_group")
        .agg(row_count("case_count"), *counts(admissions=HOSPITALIZED))
        .withColumn("expected_admissions", col("case_count") * reference_rate)
        .groupBy("jurisdiction_id")
        .agg(*sums("case_count", "admissions", "expected_admissions"))
        .withColumns(
            {
                name: ratio(count, "expected_admissions")
                for name, count in numerators.items()
            }
        )
    )


def scorecard(
    cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Build one row per known jurisdiction with burden, completeness, timeliness, lab and contact tracing metrics."""
    days_to_close = when(holds(INVESTIGATION_CLOSED), col("days_to_close"))
    metrics = {
        "avg_completeness": avg("completeness_score"),
        "pct_closed_21d": percent(
            count_if(days_to_close <= CLOSURE_TARGET_DAYS), F.count(days_to_close)
        ),
        "pct_lab_positive": percent(F.sum("any_positive"), F.count("*")),
        "pct_traced": percent(count_if(col("n_contacts_identified") > 0), F.count("*")),
        "pct_contacts_lost": percent(
            F.sum("n_lost_to_followup"), F.sum("n_contacts_identified")
        ),
    }
    performance = (
        cases.transform(with_lab_summary, labs)
        .transform(with_contact_summary, contacts)
        .groupBy("jurisdiction_id")
        .agg(row_count("case_count"), *alias_columns(**metrics))
    )
    return (
        jurisdictions.join(performance, "jurisdiction_id", "left")
        .fillna({"case_count": 0})
        .withColumn("cases_per_100k", per_100k("case_count", "population_2022"))
        .select(
            "jurisdiction_id",
            "jurisdiction_name",
            "case_count",
            "cases_per_100k",
            *metrics,
        )
    )

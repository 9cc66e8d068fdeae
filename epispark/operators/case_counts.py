"""Case counts per disease, aggregated by week, year, demographics and severity."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    lag,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from epispark.definitions import (
    CONFIRMED,
    DIED,
    HOSPITALIZED,
    IN_INTENSIVE_CARE,
    OUTCOME_COUNTS,
    SERIES_KEYS,
)
from epispark.functions.columns import (
    counts,
    first_match,
    holds,
    alias_columns,
    present,
    row_count,
)
from epispark.functions.dates import YearBasis, epi_week, iso_year, week_start
from epispark.functions.rates import percent, rounded_mean, percent_of_group
from epispark.operators.series import aggregate_by_report_week, fill_missing_weeks
from epispark.operators.shapes import scalar_aggregate
from epispark.sources.workspace import checkpoint

# A case is assigned to the first matching tier.
SEVERITY_TIERS = {
    "4 — Fatal": DIED,
    "3 — ICU": IN_INTENSIVE_CARE,
    "2 — Hospitalized": HOSPITALIZED,
}
LOWEST_TIER = "1 — Not Hospitalized"


def weekly_summary(cases: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Compute counts, fatality and hospitalisation rates, and week-over-week change per disease and ISO week.

    The prior week is the disease's previous week with cases, unless ``fill_gaps`` zero-fills the missing weeks.
    """
    weekly = aggregate_by_report_week(
        cases, ["disease_name"], *counts(**OUTCOME_COUNTS)
    )
    if fill_gaps:
        weekly = fill_missing_weeks(weekly, ["disease_name"])
    change = col("case_count") - col("prior_week_count")
    return weekly.select(
        *alias_columns(**epi_week("week_start")),
        "disease_name",
        *OUTCOME_COUNTS,
        *alias_columns(
            case_fatality_rate=percent("death_count", "case_count", 1),
            hospitalization_rate=percent("hospitalized_count", "case_count", 1),
            prior_week_count=_prior_week_count(),
        ),
    ).withColumns(
        {"wow_change": change, "wow_pct_change": percent(change, "prior_week_count", 1)}
    )


def against_prior_week(cases: DataFrame) -> DataFrame:
    """Build the week-over-week report.

    Unlike ``weekly_summary``, this keeps null disease names and compares each disease's first week with zero.
    """
    return (
        cases.where(present("report_date"))
        .groupBy("disease_name", week_start("report_date").alias("week_start"))
        .agg(
            row_count("case_count"), *counts(hosp_count=HOSPITALIZED, death_count=DIED)
        )
        .select(
            "disease_name",
            epi_week("week_start")["epi_week_label"].alias("epi_week_label"),
            "case_count",
            "hosp_count",
            "death_count",
            *alias_columns(
                cfr=percent("death_count", "case_count", 1),
                prior_week_count=_prior_week_count(),
            ),
        )
        .withColumn("wow_change", col("case_count") - zeroifnull("prior_week_count"))
    )


def weekly_totals(cases: DataFrame, year_basis: YearBasis = "calendar") -> DataFrame:
    """Compute counts and mean completeness per year, week number and disease, without week-over-week metrics."""
    week_cols = epi_week("report_date", year_basis)
    return (
        cases.where(present("report_date"))
        .groupBy(
            *alias_columns(
                epi_year=week_cols["epi_year"], epi_week=week_cols["epi_week_num"]
            ),
            "disease_name",
        )
        .agg(
            row_count("case_count"),
            *counts(hospitalized_count=HOSPITALIZED, death_count=DIED),
            avg("completeness_score").alias("avg_completeness"),
        )
    )


def gap_filled_series(cases: DataFrame) -> DataFrame:
    """Return zero-filled weekly counts, week-over-week change and year-to-date total per jurisdiction and disease."""
    weekly = checkpoint(aggregate_by_report_week(cases, SERIES_KEYS))
    week_range = scalar_aggregate(
        weekly,
        struct(*alias_columns(first=F.min("week_start"), last=F.max("week_start"))),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    ytd_window = Window.partitionBy(*SERIES_KEYS, iso_year("week_start")).orderBy(
        "week_start"
    )
    return fill_missing_weeks(
        weekly, SERIES_KEYS, week_range["first"], week_range["last"]
    ).select(
        *SERIES_KEYS,
        "week_start",
        epi_week("week_start")["epi_week_label"].alias("epi_week_label"),
        "case_count",
        *alias_columns(
            wow_change=col("case_count") - lag("case_count").over(series_window),
            year_to_date=F.sum("case_count").over(ytd_window),
        ),
    )


def epidemic_curve(
    weekly: DataFrame, diseases: Collection[str] | None = None, top: int = 5
) -> DataFrame:
    """Return the series of the ``top`` most reported diseases in a ``weekly_summary``.

    If ``diseases`` is non-empty, only those diseases are ranked.
    """
    weekly_counts = weekly.select(
        "disease_name", "epi_year", "epi_week_num", "case_count"
    )
    weekly_counts = checkpoint(
        weekly_counts.where(col("disease_name").isin(*diseases))
        if diseases
        else weekly_counts
    )
    rank_order = [desc("total"), "disease_name"]
    top_diseases = (
        weekly_counts.groupBy("disease_name")
        .agg(F.sum("case_count").alias("total"))
        .orderBy(*rank_order)
        .limit(top)
        .withColumn("disease_rank", row_number().over(Window.orderBy(*rank_order)))
    )
    disease_window = Window.partitionBy("disease_name").orderBy(
        "epi_year", "epi_week_num"
    )
    return (
        weekly_counts.join(broadcast(top_diseases), "disease_name")
        .withColumn("week_position", row_number().over(disease_window) - 1)
        .select(
            "disease_name",
            "disease_rank",
            "epi_year",
            "epi_week_num",
            "week_position",
            "case_count",
        )
    )


def disease_summary(cases: DataFrame) -> DataFrame:
    """Count all reported cases per disease, plus the cases, hospitalisations and deaths with a report date."""
    has_date = present("report_date")
    return (
        cases.where(present("disease_name"))
        .groupBy("disease_name")
        .agg(
            row_count("reported_cases"),
            *counts(
                total_cases=has_date,
                hospitalizations=holds(HOSPITALIZED) & has_date,
                deaths=holds(DIED) & has_date,
            ),
        )
    )


def yearly_counts(cases: DataFrame) -> DataFrame:
    """Compute counts, fatality rate and percentage of confirmed cases per disease and calendar year."""
    return (
        cases.where(present("report_date"))
        .groupBy("disease_name", year("report_date").alias("report_year"))
        .agg(
            row_count("case_count"),
            *counts(hospitalized=HOSPITALIZED, deaths=DIED, confirmed=CONFIRMED),
        )
        .withColumn("case_fatality_rate", percent("deaths", "case_count", 1))
        .withColumn("pct_confirmed", percent("confirmed", "case_count", 1))
        .drop("confirmed")
    )


def age_sex_distribution(cases: DataFrame) -> DataFrame:
    """Compute each disease's case distribution by age group and sex, excluding cases missing either."""
    return (
        cases.where(present("age_group", "sex"))
        .groupBy("disease_name", "age_group", "sex")
        .agg(row_count("case_count"))
        .withColumn(
            "pct_of_disease", percent_of_group("case_count", ["disease_name"], 1)
        )
    )


def severity_tiers(cases: DataFrame) -> DataFrame:
    """Count each disease's cases by most severe outcome, with each tier's percentage and mean age."""
    tier_pct = percent_of_group("case_count", ["disease_name"], 1)
    return (
        cases.groupBy(
            "disease_name",
            first_match(SEVERITY_TIERS, LOWEST_TIER).alias("severity_tier"),
        )
        .agg(row_count("case_count"), rounded_mean("age_years").alias("mean_age"))
        .select(
            "disease_name",
            "severity_tier",
            "case_count",
            tier_pct.alias("pct_of_disease"),
            "mean_age",
        )
    )


def coverage(cases: DataFrame) -> DataFrame:
    """Return one row with the case count and the number of distinct weeks, diseases and jurisdictions."""
    week = when(present("disease_name"), week_start("report_date"))
    return (
        cases.groupBy(week.alias("week"), *SERIES_KEYS)
        .count()
        .agg(
            *alias_columns(
                case_count=zeroifnull(F.sum("count")),
                weeks_covered=count_distinct("week"),
                diseases_tracked=count_distinct("disease_name"),
                jurisdictions_covered=count_distinct("jurisdiction_id"),
            )
        )
    )


def _prior_week_count() -> Column:
    return lag("case_count").over(
        Window.partitionBy("disease_name").orderBy("week_start")
    )

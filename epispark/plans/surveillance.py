"""Jobs that aggregate case counts by week, year, geography and demographics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epispark.operators import case_counts, incidence
from epispark.plans import steps
from epispark.plans.inputs import read_cleaned
from epispark.schemas import CASES, JURISDICTIONS
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import OutputFolder


def weekly_case_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Publish weekly case counts per disease with fatality and hospitalisation rates and week-over-week change."""
    output = OutputFolder.for_job(spark, output_dir, "weekly_case_summary")
    return steps.publish_weekly_summary(
        output, read_cleaned(spark, data_dir, CASES), fill_gaps
    )


def weekly_prior_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly cases, hospitalisations and deaths per disease with the previous reported week."""
    return case_counts.against_prior_week(read_cleaned(spark, data_dir, CASES))


def weekly_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled weekly series per jurisdiction and disease, with year-to-date totals."""
    return case_counts.gap_filled_series(read_cleaned(spark, data_dir, CASES))


def epidemic_curve(
    spark: SparkSession, data_dir: str, diseases: Sequence[str] = (), top: int = 5
) -> DataFrame:
    """Return the weekly series of the most reported diseases, restricted to ``diseases`` if provided."""
    return case_counts.epidemic_curve(
        case_counts.weekly_summary(read_cleaned(spark, data_dir, CASES)), diseases, top
    )


def disease_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cases, hospitalisations, deaths, fatality rate and confirmed share per disease and year."""
    return case_counts.yearly_counts(read_cleaned(spark, data_dir, CASES))


def age_sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of cases by age group and sex for each disease."""
    return case_counts.age_sex_distribution(read_cleaned(spark, data_dir, CASES))


def severity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each disease's cases by most severe outcome, with each tier's share and mean age."""
    return case_counts.severity_tiers(read_cleaned(spark, data_dir, CASES))


def jurisdiction_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly counts, mean completeness and incidence per 100,000 for each jurisdiction and disease."""
    output = OutputFolder.for_job(spark, output_dir, "jurisdiction_summary")
    jurisdictions = read_feed(spark, data_dir, JURISDICTIONS)
    return steps.publish_jurisdiction_summary(
        output, read_cleaned(spark, data_dir, CASES), jurisdictions
    )


def incidence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jurisdictions within each year by incidence per 100,000 residents."""
    return incidence.yearly_ranking(
        read_cleaned(spark, data_dir, CASES), read_feed(spark, data_dir, JURISDICTIONS)
    )


def incidence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly cases and incidence per disease to jurisdiction, region and national level."""
    return incidence.area_rollup(
        read_cleaned(spark, data_dir, CASES), read_feed(spark, data_dir, JURISDICTIONS)
    )


def standardized_admission_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected hospital admissions per jurisdiction, adjusting for disease and age mix."""
    return incidence.standardized_admissions(read_cleaned(spark, data_dir, CASES))

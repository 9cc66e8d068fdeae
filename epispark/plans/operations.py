"""Jobs that compute operational metrics for data sources, investigations and laboratories."""

from pyspark.sql import DataFrame, SparkSession

from epispark.definitions import CLOSURE_TARGET_DAYS
from epispark.operators import (
    completeness,
    delays,
    incidence,
    investigations,
    laboratory,
)
from epispark.plans.inputs import read_cases_for_join, read_cleaned
from epispark.schemas import CASES, CONTACTS, JURISDICTIONS, LAB_RESULTS
from epispark.sources.feeds import read_feed


def investigation_timeliness(
    spark: SparkSession,
    data_dir: str,
    prompt_days: int = 7,
    target_days: int = CLOSURE_TARGET_DAYS,
) -> DataFrame:
    """Measure investigation closure times against two targets, per disease and jurisdiction."""
    return investigations.timeliness(
        read_cleaned(spark, data_dir, CASES), prompt_days, target_days
    )


def open_investigation_backlog(
    spark: SparkSession, data_dir: str, target_days: int = CLOSURE_TARGET_DAYS
) -> DataFrame:
    """Count open and overdue investigations at the end of each week, per jurisdiction."""
    return investigations.weekly_backlog(
        read_cleaned(spark, data_dir, CASES), target_days
    )


def investigation_closure_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-closure survival curves per jurisdiction, including investigations that are still open."""
    return investigations.closure_curves(read_cleaned(spark, data_dir, CASES))


def completeness_trend(
    spark: SparkSession, data_dir: str, max_drop: float = 5.0
) -> DataFrame:
    """Compute the weekly mean completeness score and flag drops of more than ``max_drop`` points."""
    return completeness.weekly_trend(read_cleaned(spark, data_dir, CASES), max_drop)


def data_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise case volume and report completeness by source system."""
    return completeness.source_mix(read_cleaned(spark, data_dir, CASES))


def jurisdiction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of burden, completeness, timeliness, lab and tracing metrics per listed jurisdiction."""
    cases = read_cases_for_join(spark, data_dir)
    labs = read_cleaned(spark, data_dir, LAB_RESULTS)
    contacts = read_cleaned(spark, data_dir, CONTACTS)
    return incidence.scorecard(
        cases, labs, contacts, read_feed(spark, data_dir, JURISDICTIONS)
    )


def reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by disease, report week and delay in weeks until first receipt."""
    return delays.reporting_triangle(read_feed(spark, data_dir, CASES))


def approx_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of the onset-to-report and report-to-receipt delays."""
    return delays.delay_quantiles(read_cleaned(spark, data_dir, CASES))


def lab_positivity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly test volume and positivity by the disease of the linked case."""
    return laboratory.weekly_positivity(
        read_cases_for_join(spark, data_dir), read_cleaned(spark, data_dir, LAB_RESULTS)
    )


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from specimen collection to result, per laboratory and test type."""
    return laboratory.turnaround_times(read_cleaned(spark, data_dir, LAB_RESULTS))


def case_lab_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case classification with lab evidence, e.g. to count confirmed cases with no positive test."""
    return laboratory.concordance(
        read_cases_for_join(spark, data_dir), read_cleaned(spark, data_dir, LAB_RESULTS)
    )

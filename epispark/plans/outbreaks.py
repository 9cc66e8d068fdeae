"""Jobs that detect and describe outbreaks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epispark.models import seasonal
from epispark.operators import outbreaks
from epispark.operators.backtesting import backtest
from epispark.plans.inputs import read_cleaned
from epispark.schemas import CASES


def outbreak_alerts(
    spark: SparkSession,
    data_dir: str,
    current_year: int | None = None,
    spread: str = "range",
    include_current: bool = True,
) -> DataFrame:
    """Test the current year's weekly counts per disease against the same week across all years."""
    return outbreaks.same_week_alerts(
        read_cleaned(spark, data_dir, CASES), current_year, spread, include_current
    )


def local_outbreak_alerts(
    spark: SparkSession, data_dir: str, current_year: int | None = None, years: int = 3
) -> DataFrame:
    """Test current-year weekly counts per jurisdiction and disease against the same week of prior years only."""
    return outbreaks.local_alerts(
        read_cleaned(spark, data_dir, CASES), current_year, years
    )


def rolling_four_week_alerts(
    spark: SparkSession, data_dir: str, weeks: int = 4, k: float = 2.0
) -> DataFrame:
    """Test weekly counts per disease against the rolling average plus ``k`` standard deviations."""
    return outbreaks.rolling_alerts(read_cleaned(spark, data_dir, CASES), weeks, k)


def cusum_alerts(
    spark: SparkSession, data_dir: str, slack: float = 1.0, limit: float = 4.0
) -> DataFrame:
    """Apply a cumulative sum (CUSUM) test to weekly counts per disease to detect slow, sustained increases."""
    return seasonal.cusum_alerts(
        read_cleaned(spark, data_dir, CASES), slack=slack, limit=limit
    )


def seasonal_model_alerts(
    spark: SparkSession, data_dir: str, z: float = 3.09, min_cases: int = 3
) -> DataFrame:
    """Test non-zero weekly counts per jurisdiction and disease against a seasonal model with a trend."""
    return seasonal.seasonal_alerts(read_cleaned(spark, data_dir, CASES), z, min_cases)


def alert_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2023, 1, 2),
    k: Sequence[int] = (2, 3),
) -> DataFrame:
    """Backtest each alert rule against flagged outbreaks, reporting detections, timeliness and alert volume."""
    return backtest(read_cleaned(spark, data_dir, CASES), first_week, k)


def endemic_baselines(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute the weekly baseline per jurisdiction and disease, excluding outbreak weeks."""
    return outbreaks.endemic_baselines(read_cleaned(spark, data_dir, CASES), deviations)


def outbreak_case_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the geographic concentration of outbreak-associated and sporadic cases per disease."""
    return outbreaks.case_clustering(read_cleaned(spark, data_dir, CASES))


def outbreak_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14
) -> DataFrame:
    """Group outbreak-associated cases into episodes per disease and jurisdiction, with dates and outcome counts."""
    return outbreaks.group_into_episodes(
        read_cleaned(spark, data_dir, CASES), max_gap_days
    )

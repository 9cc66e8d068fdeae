"""Outbreak detection on weekly counts, and summaries of known outbreaks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from epispark.definitions import (
    DIED,
    HOSPITALIZED,
    NO_ALERT,
    OUTBREAK_ASSOCIATED,
    SERIES_KEYS,
)
from epispark.functions.columns import (
    counts,
    first_match,
    holds,
    indicator,
    alias_columns,
    present,
    row_count,
    sum_where,
    sums,
)
from epispark.functions.dates import weeks_between
from epispark.functions.moments import Moments, square
from epispark.functions.rates import ratio, percent_of_group
from epispark.operators.series import aggregate_by_report_week, fill_missing_weeks
from epispark.operators.shapes import scalar_aggregate
from epispark.sources.workspace import checkpoint

# Threshold for each alert level, in standard deviations above the mean, highest first.
ALERT_LEVELS = {"HIGH ALERT": 3, "ALERT": 2}

# Range rule of thumb: most of a normal distribution lies in an interval four standard deviations wide.
_DEVIATIONS_PER_RANGE = 4


def same_week_alerts(
    cases: DataFrame,
    current_year: int | None = None,
    spread: Literal["range", "sample"] = "range",
    include_current: bool = True,
) -> DataFrame:
    """Compare each week of the current year with the same week of all years that had cases in that week.

    The current year defaults to the latest calendar year reported. The spread is a quarter of the range of
    the baseline counts, or their sample standard deviation.
    """
    count = col("case_count")
    baseline_count = count if include_current else when(col("years_back") > 0, count)
    weekly_stats = (
        _weekly_by_years_back(cases, ["disease_name"], current_year)
        .groupBy("disease_name", "epi_year", "epi_week_num")
        .agg(
            *alias_columns(
                current_count=sum_where("years_back = 0", count),
                n=F.count(baseline_count),
                total=F.sum(baseline_count),
                squares=F.sum(square(baseline_count)),
                range=F.max(baseline_count) - F.min(baseline_count),
            )
        )
        .where("current_count > 0")
    )
    baseline = Moments(col("n"), col("total"), col("squares"))
    thresholds, alert_conditions = {}, {}
    for level, n_stddevs in ALERT_LEVELS.items():
        if spread == "range":
            # Use a common denominator so that rounding error cannot flag a count exactly on the threshold.
            margin = baseline.n * col("range") * n_stddevs / _DEVIATIONS_PER_RANGE
            thresholds[n_stddevs] = ratio(baseline.total + margin, baseline.n)
            alert_conditions[level] = col("current_count") > thresholds[n_stddevs]
        elif spread == "sample":
            thresholds[n_stddevs] = baseline.mean() + n_stddevs * baseline.deviation()
            alert_conditions[level] = baseline.exceeded_by("current_count", n_stddevs)
        else:
            raise ValueError(f"unknown measure of spread: {spread}")
    return weekly_stats.select(
        "disease_name",
        "epi_year",
        "epi_week_num",
        "current_count",
        F.round(baseline.mean(), 1).alias("historical_mean"),
        *(
            F.round(thresholds[k], 1).alias(f"alert_threshold_{k}sd")
            for k in sorted(thresholds)
        ),
        first_match(alert_conditions, NO_ALERT).alias("alert_status"),
    )


def local_alerts(
    cases: DataFrame, current_year: int | None = None, baseline_years: int = 3
) -> DataFrame:
    """Per jurisdiction and disease, compare each current week with the same week of the preceding years.

    A year without cases in that week counts as 0. Week 53 is compared with week 52, which every year has.
    """
    week = col("epi_week_num")
    is_current = col("years_back") == 0
    target_weeks = when(~is_current & (week == 52), lit([52, 53])).otherwise(
        array(week)
    )
    baseline = Moments(lit(baseline_years), col("total"), col("squares"))
    alert_conditions = {
        level: baseline.exceeded_by("current_count", k)
        for level, k in ALERT_LEVELS.items()
    }
    return (
        _weekly_by_years_back(cases, SERIES_KEYS, current_year)
        .where(
            is_current | (col("years_back").between(1, baseline_years) & (week <= 52))
        )
        .withColumn("epi_week_num", explode(target_weeks))
        .groupBy(*SERIES_KEYS, "epi_year", "epi_week_num")
        .agg(
            *alias_columns(
                current_count=sum_where(is_current, "case_count"),
                total=sum_where(~is_current, "case_count"),
                squares=sum_where(~is_current, square("case_count")),
            )
        )
        .where("current_count > 0")
        .withColumns(
            {"baseline_mean": baseline.mean(), "baseline_sd": baseline.deviation()}
        )
        .withColumn("alert_status", first_match(alert_conditions, NO_ALERT))
        .drop("total", "squares")
    )


def rolling_alerts(cases: DataFrame, weeks: int = 4, k: float = 2) -> DataFrame:
    """Flag weekly disease counts more than ``k`` standard deviations above the mean of the preceding ``weeks``."""
    if weeks < 2:
        raise ValueError("a standard deviation needs at least two weeks")
    trailing_window = (
        Window.partitionBy("disease_name").orderBy("week_start").rowsBetween(-weeks, -1)
    )
    has_full_window = F.count("*").over(trailing_window) == weeks
    baseline = Moments(lit(weeks), col("total"), col("squares"))
    return (
        fill_missing_weeks(
            aggregate_by_report_week(cases, ["disease_name"]), ["disease_name"]
        )
        .withColumns(
            {
                "total": when(
                    has_full_window, F.sum("case_count").over(trailing_window)
                ),
                "squares": F.sum(square("case_count")).over(trailing_window),
            }
        )
        .withColumns(
            {"rolling_mean": baseline.mean(), "rolling_sd": baseline.deviation()}
        )
        .withColumn("threshold", col("rolling_mean") + k * col("rolling_sd"))
        .withColumn(
            "is_alert", coalesce(baseline.exceeded_by("case_count", k), lit(False))
        )
        .drop("total", "squares")
    )


def endemic_baselines(
    cases: DataFrame, n_stddevs: float = 3, min_spread: float = 1
) -> DataFrame:
    """Compute each series' weekly mean and spread after iteratively removing high outliers (sigma clipping).

    Each pass removes only the highest counts, so a single fold over the counts in descending order performs
    all passes without launching a Spark job per iteration. The folded array has one entry per week with
    cases; weeks with no cases are never removed.
    """
    weekly = checkpoint(aggregate_by_report_week(cases, SERIES_KEYS))
    total_weeks = scalar_aggregate(
        weekly, weeks_between(F.min("week_start"), F.max("week_start")) + 1
    )

    def pack_moments(n: Column, total: Column, squares: Column) -> Column:
        return struct(
            *alias_columns(n=n, total=total, squares=squares.cast("decimal(38, 0)"))
        )

    def unpack_moments(weeks: Column) -> Moments:
        return Moments(weeks["n"], weeks["total"], weeks["squares"])

    def build_state(retained: Column, at_pass_start: Column, passes: Column) -> Column:
        return struct(
            *alias_columns(kept=retained, at_pass_start=at_pass_start, passes=passes)
        )

    def clip_outlier(state: Column, count: Column) -> Column:
        retained = unpack_moments(state["kept"])
        passes = state["passes"]
        remaining = pack_moments(
            retained.n - 1, retained.total - count, retained.squares - square(count)
        )
        is_outlier_this_pass = unpack_moments(state["at_pass_start"]).exceeded_by(
            count, n_stddevs, min_spread
        )
        is_outlier_next_pass = retained.exceeded_by(count, n_stddevs, min_spread)
        return (
            when(
                (passes > 0) & is_outlier_this_pass,
                build_state(remaining, state["at_pass_start"], passes),
            )
            .when(
                is_outlier_next_pass, build_state(remaining, state["kept"], passes + 1)
            )
            .otherwise(state)
        )

    initial = pack_moments(col("weeks_total"), col("total"), col("squares"))
    baseline = unpack_moments(col("end.kept"))
    return (
        weekly.groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list("case_count"), asc=False).alias("highest_first"),
            *alias_columns(
                total=F.sum("case_count"), squares=F.sum(square("case_count"))
            ),
        )
        .withColumn("weeks_total", total_weeks)
        .withColumn(
            "end",
            aggregate(
                "highest_first", build_state(initial, initial, lit(0)), clip_outlier
            ),
        )
        .select(
            *SERIES_KEYS,
            "weeks_total",
            *alias_columns(
                weeks_kept=baseline.n,
                rounds=col("end.passes"),
                baseline_mean=baseline.mean(),
                baseline_spread=greatest(baseline.deviation(), lit(float(min_spread))),
            ),
        )
    )


def case_clustering(cases: DataFrame) -> DataFrame:
    """Break down each disease's outbreak-associated and sporadic cases by jurisdiction."""
    return (
        cases.where(present("outbreak_associated"))
        .groupBy("disease_name", "jurisdiction_id", "outbreak_associated")
        .agg(row_count("case_count"))
        .withColumn(
            "pct_of_disease", percent_of_group("case_count", ["disease_name"], 1)
        )
    )


def group_into_episodes(cases: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize outbreak-associated cases into episodes, splitting on gaps longer than ``max_gap_days``."""
    series_keys = ["disease_name", "jurisdiction_id"]
    window = Window.partitionBy(*series_keys).orderBy("report_date")
    gap_days = datediff("report_date", lag("report_date").over(window))
    return (
        cases.where(holds(OUTBREAK_ASSOCIATED) & present(*series_keys, "report_date"))
        .groupBy(*series_keys, "report_date")
        .agg(
            row_count("case_count"),
            *counts(hospitalized_count=HOSPITALIZED, death_count=DIED),
        )
        .withColumn("begins", indicator(gap_days > max_gap_days))
        .withColumn("episode", F.sum("begins").over(window))
        .groupBy(*series_keys, "episode")
        .agg(
            *alias_columns(
                start_date=F.min("report_date"), end_date=F.max("report_date")
            ),
            *sums("case_count", "hospitalized_count", "death_count"),
            min_by("report_date", struct(-col("case_count"), "report_date")).alias(
                "peak_date"
            ),
        )
        .drop("episode")
    )


def _weekly_by_years_back(
    cases: DataFrame, series_keys: Sequence[str], current_year: int | None
) -> DataFrame:
    """Count cases by series, week number and ISO years before the current year, which is output as ``epi_year``."""
    weekly = checkpoint(
        cases.where(present("report_date"))
        .groupBy(*series_keys, "epi_year", "epi_week_num")
        .agg(row_count("case_count"), F.max("report_date").alias("last_report"))
    )
    year = (
        scalar_aggregate(weekly, F.year(F.max("last_report")))
        if current_year is None
        else lit(current_year)
    )
    return weekly.where(present(*series_keys)).select(
        *series_keys,
        "epi_week_num",
        "case_count",
        *alias_columns(epi_year=year, years_back=year - col("epi_year")),
    )

"""Backtesting of alert rules against outbreaks flagged by investigators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from epispark.definitions import OUTBREAK_ASSOCIATED, SERIES_KEYS
from epispark.functions.columns import counts, alias_columns, explode_rows, sums
from epispark.functions.moments import Moments, square
from epispark.operators.series import aggregate_by_report_week
from epispark.operators.shapes import scalar_aggregate
from epispark.sources.workspace import checkpoint

_MIN_FLAGGED_CASES = 5
_MEAN_MULTIPLIER = 3
_PRECEDING_WEEKS = (1, 2, 3, 4)
_PRIOR_YEAR_LAGS = (52, 104, 156)


def backtest(
    cases: DataFrame, first_week: date, deviations: Sequence[int]
) -> DataFrame:
    """Compute alert and detection metrics from ``first_week`` on, per rule, ``deviations`` value and disease.

    An outbreak is a run of consecutive weeks in which a series' outbreak-associated case count is at least five
    and at least three times its mean weekly count. The rules compare a week with the previous four weeks
    (``rolling``) or the same week in the previous three years (``prior_years``). The ``range`` rule uses those
    three prior-year weeks plus the current one, estimating the standard deviation as a quarter of their range.
    Zero-count weeks cannot alert or belong to an outbreak, so no gap filling is needed.
    """
    if not deviations or min(deviations) < 0:
        raise ValueError(
            "give at least one number of deviations, none of them negative"
        )
    weekly = checkpoint(
        aggregate_by_report_week(
            cases, SERIES_KEYS, *counts(case_count="true", flagged=OUTBREAK_ASSOCIATED)
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("week")
    flagged = col("flagged")
    n_weeks = scalar_aggregate(weekly, count_distinct("week_start"))
    is_elevated = flagged * col("n_weeks") >= _MEAN_MULTIPLIER * F.sum(
        "case_count"
    ).over(series_window)
    in_eval_period = col("week_start") >= first_week

    def lag_by_weeks(col_name: str, offset: int) -> Column:
        return F.max(col_name).over(ordered_window.rangeBetween(-offset, -offset))

    starts_outbreak = col("in_outbreak") & ~coalesce(
        lag_by_weeks("in_outbreak", 1), lit(False)
    )
    labelled_weeks = (
        weekly.withColumns(
            {"week": floor(unix_date("week_start") / 7), "n_weeks": n_weeks}
        )
        .withColumns(
            {
                f"ago_{n}": zeroifnull(lag_by_weeks("case_count", n))
                for n in _PRECEDING_WEEKS + _PRIOR_YEAR_LAGS
            }
        )
        .withColumn(
            "in_outbreak",
            in_eval_period & (flagged >= _MIN_FLAGGED_CASES) & is_elevated,
        )
        .withColumn("start", when(starts_outbreak, col("week")))
        .withColumn(
            "outbreak", when(col("in_outbreak"), F.max("start").over(ordered_window))
        )
    )
    rule_results = (
        {"rule": lit(rule), "k": lit(k), "alert": in_eval_period & alert}
        for k in sorted(set(deviations))
        for rule, alert in _build_alert_rules(k).items()
    )
    metrics = {
        "alerts": "alert",
        "true_alerts": "alert AND in_outbreak",
        "outbreak_weeks": "in_outbreak",
    }
    return (
        labelled_weeks.select(
            *SERIES_KEYS, "week", "in_outbreak", "outbreak", explode_rows(rule_results)
        )
        .groupBy("rule", "k", *SERIES_KEYS, "outbreak")
        .agg(
            *counts(**metrics),
            expr("min(if(alert, week - outbreak, NULL))").alias("delay"),
        )
        .groupBy("rule", "k", "disease_name")
        .agg(
            *sums(*metrics),
            *alias_columns(
                outbreaks=count("outbreak"),
                outbreaks_detected=count("delay"),
                mean_delay_weeks=avg("delay"),
            ),
        )
    )


def _build_alert_rules(k: int) -> dict[str, Column]:
    def exceeds_baseline(lags: Sequence[int]) -> Column:
        values = [col(f"ago_{n}") for n in lags]
        return Moments(
            lit(len(lags)), sum(values), sum(map(square, values))
        ).exceeded_by("case_count", k)

    week_counts = [col("case_count"), *(col(f"ago_{n}") for n in _PRIOR_YEAR_LAGS)]
    range_alert = 4 * col("case_count") > sum(week_counts) + k * (
        greatest(*week_counts) - least(*week_counts)
    )
    return {
        "rolling": exceeds_baseline(_PRECEDING_WEEKS),
        "prior_years": exceeds_baseline(_PRIOR_YEAR_LAGS),
        "range": range_alert,
    }

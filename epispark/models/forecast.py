"""One-week-ahead case count forecasts per disease.

Each week is predicted from its seasonal baseline and from recent weeks' deviations from their own baselines.
A square-root transform stabilizes the variance across rare and common diseases, so a single pooled regression
can be fitted on all of them.
"""

import operator
from datetime import date, timedelta
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    size,
    sqrt,
    try_add,
    try_divide,
    zeroifnull,
)

from epispark.functions.columns import alias_columns, present
from epispark.operators.series import aggregate_by_report_week, fill_missing_weeks
from epispark.sources.workspace import checkpoint

ROLLING_WEEKS = 4

# Anscombe transform offset, which stabilizes the variance of the square root of a Poisson count.
_OFFSET = 3 / 8
_WEEKS_PER_YEAR = 365.25 / 7
_SEASON_YEARS = 4
_SEASON_HALF_WIDTH = 3

# Prior weight for each predictor. These dominate the fit when there is little training history.
_PRIOR_WEIGHTS = {
    "usual": 1.0,
    "excess_last": 0.4,
    "excess_before": 0.2,
    "excess_earlier": 0.1,
}


def backtest(cases: DataFrame, first_week: date, n_weeks: int) -> DataFrame:
    """Backtest forecasts for ``n_weeks`` weeks starting at ``first_week``, which must be a Monday.

    Each forecast uses only earlier weeks. The rolling mean is included for comparison.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_week} is none")
    history = checkpoint(_with_predictors(_weekly_series(cases, first_week, n_weeks)))
    is_test_week = col("week_start") >= first_week
    weights = _fit(history.where(~is_test_week & present("seasonal", *_PRIOR_WEIGHTS)))
    sqrt_forecast = reduce(
        operator.add, (zeroifnull(name) * weight for name, weight in weights.items())
    )
    forecast = greatest(greatest(sqrt_forecast, lit(0.0)) ** 2 - _OFFSET, lit(0.0))
    return history.where(is_test_week).select(
        "disease_name",
        "week_start",
        *alias_columns(actual_count="case_count"),
        "rolling_mean",
        *alias_columns(forecast_count=forecast),
    )


def _weekly_series(cases: DataFrame, first_week: date, n_weeks: int) -> DataFrame:
    """Return gap-filled weekly counts through the last test week, for diseases seen before ``first_week``."""
    last_week = first_week + timedelta(weeks=n_weeks - 1)
    disease_window = Window.partitionBy("disease_name")
    weekly_counts = (
        aggregate_by_report_week(cases, ["disease_name"])
        .where(col("week_start") <= last_week)
        .withColumn(
            "seen_before", F.min("week_start").over(disease_window) < first_week
        )
        .where("seen_before")
        .drop("seen_before")
    )
    start = least("week_start", lit(first_week - timedelta(weeks=ROLLING_WEEKS)))
    return fill_missing_weeks(weekly_counts, ["disease_name"], start, lit(last_week))


def _with_predictors(series: DataFrame) -> DataFrame:
    window = Window.partitionBy("disease_name").orderBy("week_start")
    seasonal_lags = array_compact(
        array(
            *(
                lag("smooth", round(years * _WEEKS_PER_YEAR)).over(window)
                for years in range(1, _SEASON_YEARS + 1)
            )
        )
    )
    residuals = [
        lag(col("level") - col("usual"), weeks).over(window) for weeks in (1, 2, 3, 4)
    ]
    expanding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        series.withColumn("level", sqrt(col("case_count") + _OFFSET))
        .withColumn(
            "rolling_mean",
            avg("case_count").over(window.rowsBetween(-ROLLING_WEEKS, -1)),
        )
        .withColumn(
            "smooth",
            avg("level").over(
                window.rowsBetween(-_SEASON_HALF_WIDTH, _SEASON_HALF_WIDTH)
            ),
        )
        .withColumn(
            "seasonal",
            try_divide(
                aggregate(seasonal_lags, lit(0.0), try_add), size(seasonal_lags)
            ),
        )
        .withColumn("usual", coalesce("seasonal", avg("level").over(expanding_window)))
        .withColumns(
            {
                "excess_last": residuals[0],
                "excess_before": residuals[1],
                "excess_earlier": (residuals[2] + residuals[3]) / 2,
            }
        )
    )


def _fit(train_df: DataFrame) -> dict[str, float]:
    """Fit a ridge regression that shrinks toward the prior weights. Spark aggregates the 4x4 normal equations."""
    terms = [*_PRIOR_WEIGHTS, "level"]
    cross_products = train_df.agg(
        *(zeroifnull(F.sum(col(a) * col(b))) for a in _PRIOR_WEIGHTS for b in terms)
    )
    sums = np.reshape(cross_products.first(), (len(_PRIOR_WEIGHTS), len(terms)))
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    weights = np.linalg.solve(sums[:, :-1] + np.eye(len(prior)), sums[:, -1] + prior)
    return dict(zip(_PRIOR_WEIGHTS, weights.tolist()))

"""Outbreak detection against a seasonal baseline, based on Farrington et al. (1996).

Each series is fitted with a quasi-Poisson regression with a trend and two yearly harmonics. Weeks far above
the fit are downweighted and the model is refitted, so that outbreaks do not raise their own threshold. Weeks
without cases are zero-filled, unless they fall within a long gap in the entire feed.

The functions that run on the executors are pickled by value and use nothing else from the package, so it
need not be installed there.
"""

import sys
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, sqrt, unix_date

from epispark.definitions import SERIES_KEYS
from epispark.operators.series import aggregate_by_report_week
from epispark.session import shuffle_parallelism
from epispark.sources.workspace import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEEKS_PER_YEAR = 365.25 / 7
_HARMONICS = 2
_REFITS = 4
# Weeks whose standardised residual exceeds this count as past outbreaks.
_OUTBREAK_RESIDUAL = 2.58
_MAX_STEPS = 50
# Feed-wide gaps above the first limit are treated as unobserved; above the second, each side is fitted separately.
_MAX_QUIET_WEEKS = 4
_MAX_BRIDGED_WEEKS = 52


def seasonal_alerts(cases: DataFrame, z: float = 3.09, min_cases: int = 3) -> DataFrame:
    """Return the expected count, threshold and alert flag per jurisdiction, disease and week with cases.

    A week is flagged if it has at least ``min_cases`` and is more than ``z`` standard deviations above the
    baseline; the default is exceeded by chance once in a thousand weeks. The baseline is fitted on the whole
    period, including zero-count weeks.
    """
    # Counts are approximately normal after a 2/3 power transform.
    expected = col("expected_count")
    count = col("case_count")
    threshold = expected * (1 + 2 / 3 * z * sqrt(col("dispersion") / expected)) ** 1.5
    return _fit_weekly_series(
        cases, SERIES_KEYS, lambda pdf: pdf[pdf["case_count"] > 0]
    ).withColumns(
        {"threshold": threshold, "is_alert": (count > threshold) & (count >= min_cases)}
    )


def cusum_alerts(cases: DataFrame, slack: float = 1, limit: float = 4) -> DataFrame:
    """Run a one-sided CUSUM on each disease's seasonal residuals to detect small, sustained increases.

    ``excess`` is standardised using the series' estimated dispersion, so the alert rate does not grow with
    volume. The sum is reduced by ``slack`` every week, floored at 0, and reset after exceeding ``limit``.
    """

    def add_cusum(pdf: pd.DataFrame) -> pd.DataFrame:
        excess = _residuals(pdf["case_count"], pdf["expected_count"]) / np.sqrt(
            pdf["dispersion"]
        )
        cusum = accumulate(
            excess, lambda acc, x: max(acc * (acc <= limit) + x - slack, 0), initial=0.0
        )
        return pdf.assign(excess=excess, cusum=list(cusum)[1:])

    cusum_df = _fit_weekly_series(
        cases, ["disease_name"], add_cusum, ["excess", "cusum"]
    )
    return cusum_df.withColumn("is_alert", col("cusum") > limit)


def _fit_weekly_series(
    cases: DataFrame,
    series_keys: Sequence[str],
    postprocess: Callable[[pd.DataFrame], pd.DataFrame],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a baseline per series and period, then apply ``postprocess`` to its observed weeks in date order."""
    weekly = checkpoint(
        aggregate_by_report_week(cases, series_keys).withColumn(
            "week_start", unix_date("week_start")
        )
    )
    observed = _observed_weeks(
        [row[0] for row in weekly.select("week_start").distinct().collect()]
    )
    periods = np.split(
        observed, np.flatnonzero(np.diff(observed) > 7 * _MAX_BRIDGED_WEEKS) + 1
    )

    def fit_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = series_pdf.set_index("week_start")["case_count"]
        period_fits = []
        for week_starts in periods:
            if (
                filled_counts := counts.reindex(week_starts, fill_value=0).to_numpy()
            ).any():
                expected, dispersion = fit_baseline(
                    filled_counts, (week_starts - week_starts[0]) // 7
                )
                data = dict(
                    series_pdf.iloc[0][list(series_keys)],
                    week_start=week_starts,
                    case_count=filled_counts,
                )
                period_fits.append(
                    postprocess(
                        pd.DataFrame(data).assign(
                            expected_count=expected, dispersion=dispersion
                        )
                    )
                )
        return pd.concat(period_fits)

    # Repartition for parallelism: the data is small (at most one row per series and week) but fitting is expensive.
    repartitioned = weekly.repartition(
        shuffle_parallelism(cases.sparkSession), *series_keys
    )
    schema = weekly.withColumns(
        dict.fromkeys(["expected_count", "dispersion", *extra_cols], lit(0.0))
    ).schema
    fitted = repartitioned.groupBy(*series_keys).applyInPandas(fit_series, schema)
    return fitted.withColumn("week_start", date_from_unix_date("week_start"))


def _observed_weeks(weeks_with_cases: Sequence[int]) -> np.ndarray:
    """Return the sorted start dates (Mondays, as epoch days) of weeks with cases, with short gaps filled in."""
    week_starts = sorted(weeks_with_cases)
    gaps = (
        range(week + 7, next_week, 7)
        for week, next_week in zip(week_starts, week_starts[1:])
    )
    return np.array(
        sorted(
            [
                *week_starts,
                *(day for gap in gaps if len(gap) <= _MAX_QUIET_WEEKS for day in gap),
            ]
        ),
        int,
    )


def _residuals(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return 1.5 * (counts ** (2 / 3) - expected ** (2 / 3)) / expected ** (1 / 6)


def fit_baseline(
    counts: np.ndarray, week_indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one series and return its expected weekly counts and dispersion (variance-to-mean ratio)."""
    angles = (
        2
        * np.pi
        * np.outer(week_indices, np.arange(1, _HARMONICS + 1))
        / _WEEKS_PER_YEAR
    )
    trend = (week_indices - week_indices.mean()) / max(
        len(week_indices), _WEEKS_PER_YEAR
    )
    design = np.column_stack(
        [np.ones(len(week_indices)), trend, np.sin(angles), np.cos(angles)]
    )
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean())
    weights = np.ones(len(week_indices))
    for _ in range(1 + _REFITS):
        coefficients = _poisson_fit(design, counts, weights, coefficients)
        expected = np.exp(design @ coefficients)
        residuals = _residuals(counts, expected)
        dispersion = max(
            1.0,
            np.sum(weights * residuals**2) / max(weights.sum() - design.shape[1], 1),
        )
        std_residuals = residuals / np.sqrt(dispersion)
        # A single case never counts as an outbreak, regardless of its residual.
        is_outbreak = (std_residuals > _OUTBREAK_RESIDUAL) & (counts > 1)
        weights = 1 / np.where(is_outbreak, std_residuals, 1) ** 2
    return expected, dispersion


def _poisson_fit(
    design: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    initial_guess: np.ndarray,
) -> np.ndarray:
    """Fit a weighted Poisson regression using damped Newton steps.

    A unit ridge penalty on all coefficients except the intercept keeps the fit flat for sparse series.
    """
    ridge = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = initial_guess
    for _ in range(_MAX_STEPS):
        expected = np.exp(design @ coefficients)
        gradient = design.T @ (weights * (counts - expected)) - ridge @ coefficients
        step = np.linalg.solve(
            (design.T * (weights * expected)) @ design + ridge, gradient
        )
        step_size = np.abs(step).max()
        coefficients = coefficients + step / max(step_size, 1)
        if step_size < 1e-6:
            break
    return coefficients

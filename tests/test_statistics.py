"""Test quantiles, the chi-square test and sketches against exact reference results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from epispark.operators.distributions import describe
from epispark.operators.frequencies import chi_square, chi_square_tail
from epispark.operators.shapes import literal_table
from epispark.operators.sketches import heavy_hitters
from epispark.plans.operations import approx_reporting_delays
from epispark.plans.statistics import age_sex_chi_square
from epispark.plans.tracing import approx_cases_traced, approx_heavy_contact_cases
from tests.comparison import query_cleaned_tables


@pytest.mark.parametrize(
    ("method", "numpy_method"),
    [
        ("averaged", "averaged_inverted_cdf"),
        ("lowest", "inverted_cdf"),
        ("linear", "linear"),
        ("approx", "inverted_cdf"),
    ],
)
def test_describe_matches_numpy_across_group_sizes(
    spark, at_scale, method, numpy_method
):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-size, size) / 4 for _ in range(size)]
        for size in (*range(1, 14), 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    summaries = describe(
        literal_table(spark, rows, "size int, x double"), "x", ["size"], method=method
    ).collect()
    assert len(summaries) == len(groups)
    for row in summaries:
        values = groups[row["size"]]
        assert [row.p25, row.p50, row.p75] == pytest.approx(
            np.percentile(values, [25, 50, 75], method=numpy_method)
        )
        assert (row.n, row.n_missing, row.mean) == (
            len(values),
            1,
            pytest.approx(np.mean(values)),
        )
        assert row.sd == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )


def test_describe_returns_null_statistics_for_all_null_group(spark):
    summary = describe(
        literal_table(spark, [(1, None)], "g int, x double"), "x", ["g"]
    ).first()
    assert tuple(summary) == (1, 0, 1, *[None] * 7)


def test_describe_without_grouping_columns(spark):
    summary = describe(
        literal_table(spark, zip([1.0, 3.0, None]), "x double"), "x"
    ).first()
    assert (summary.n, summary.n_missing, summary.p50) == (2, 1, 2.0)


@pytest.mark.parametrize(
    ("statistic", "freedom", "tail"),
    [
        (3.841459, 1, 0.05),
        (9.21034, 2, 0.01),
        (11.070498, 5, 0.05),
        (124.342113, 100, 0.05),
        (0, 3, 1),
        (900, 8, 0),
    ],
)
def test_chi_square_tail_matches_published_critical_values(statistic, freedom, tail):
    assert chi_square_tail(statistic, freedom) == pytest.approx(tail, rel=1e-5)


def test_age_sex_chi_square_matches_numpy(spark, data_dir):
    cell_counts = Counter(
        query_cleaned_tables(
            data_dir,
            "SELECT age_group, sex FROM tidy_cases WHERE (age_group || sex) NOT NULL",
        )
    )
    ages, sexes = (sorted(set(values)) for values in zip(*cell_counts))
    observed = np.array([[cell_counts[age, sex] for sex in sexes] for age in ages])
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    dof = (len(ages) - 1) * (len(sexes) - 1)
    cramers_v = math.sqrt(statistic / observed.sum() / (min(observed.shape) - 1))
    assert tuple(age_sex_chi_square(spark, data_dir).first()) == pytest.approx(
        (observed.sum(), dof, statistic, chi_square_tail(statistic, dof), cramers_v)
    )


def test_chi_square_includes_empty_cells_and_requires_two_levels(spark):
    diagonal_df = literal_table(
        spark, [("a", "x")] * 3 + [("b", "y")] * 5 + [(None, "x")], "r string, c string"
    )
    result = chi_square(diagonal_df, "r", "c").first()
    assert (result.n, result.chi_square, result.cramers_v) == pytest.approx((8, 8, 1))
    assert tuple(chi_square(diagonal_df.where("r = 'a'"), "r", "c").first()) == (
        3,
        0,
        None,
        None,
        None,
    )


def test_approx_distinct_cases_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact_rows = query_cleaned_tables(
        data_dir,
        """SELECT exposure_setting, isoyear(identified) AS y, week(identified) AS w, count(*), count(DISTINCT case_id)
        FROM raw_contacts WHERE case_id NOT NULL AND identified NOT NULL GROUP BY exposure_setting, ROLLUP (y, w)""",
    )
    estimates = {
        row[1:4]: row for row in approx_cases_traced(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for setting, year, week, contact_rows, case_count in exact_rows:
        row = estimates[setting, year, week]
        assert (row.period_level, row.contact_rows) == (
            "week" if week else "year" if year else "all",
            contact_rows,
        )
        assert abs(row.approx_cases - case_count) <= max(2, 0.05 * case_count)


def test_approx_delay_quantiles_within_one_percent_rank_error(spark, data_dir):
    exact_rows = query_cleaned_tables(
        data_dir,
        """SELECT measure, disease_name, jurisdiction_id, list(days ORDER BY days) FROM (
            SELECT *, (reported - onset)::DOUBLE AS onset_to_report,
                (epoch_us(received_at) - epoch_us(reported)) / 86400e6 AS report_to_receipt FROM kept_cases
        ) UNPIVOT (days FOR measure IN (onset_to_report, report_to_receipt)) WHERE days >= 0 GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row for row in approx_reporting_delays(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for *group_key, delays in exact_rows:
        row, n = estimates[tuple(group_key)], len(delays)
        assert row.n == n
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def assert_heavy_hitters(result_df, exact_counts: Counter, tolerance: float) -> None:
    estimates = {row[0]: row for row in result_df.collect()}
    max_error = tolerance * exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 2 * max_error
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.total_rows == exact_counts.total()
        assert (
            exact_counts[key] >= max_error
            and 0 <= exact_counts[key] - row.approx_rows <= max_error
        )


def test_approx_heavy_contact_cases_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        key
        for (key,) in query_cleaned_tables(
            data_dir, "SELECT case_id FROM contacts WHERE case_id NOT NULL"
        )
    )
    assert_heavy_hitters(
        approx_heavy_contact_cases(spark, data_dir), exact_counts, 0.0001
    )


def test_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, -id, int(1 / rand(1))) AS key"
    )
    assert_heavy_hitters(
        heavy_hitters(keys_df, "key", 0.01),
        Counter(keys_df.toArrow()["key"].to_pylist()),
        0.01,
    )

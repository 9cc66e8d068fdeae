"""Test the models using holdout accuracy, synthetic signals and reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from epispark.definitions import AGE_GROUPS
from epispark.models import risk
from epispark.models.seasonal import cusum_alerts, fit_baseline, seasonal_alerts
from epispark.plans import statistics, tracing
from epispark.plans.outbreaks import seasonal_model_alerts
from epispark.schemas import CASES
from tests.comparison import assert_same_rows, query_cleaned_tables
from tests.tables import create_feed_df, make_weekly_cases, write_tables


def assert_beats_group_rates(scores_df, records) -> None:
    """Assert that the model's log loss is more than 2% below that of a smoothed per-group rate baseline.

    ``records`` contains ``(id, group, outcome, is_holdout)`` tuples. Only holdout records are scored.
    """
    labels = {"Y": 1, "N": 0}
    train_counts = Counter(
        (group, outcome) for _, group, outcome, is_holdout in records if not is_holdout
    )
    predictions = {row[0]: row for row in scores_df.collect()}
    assert {key: row.label for key, row in predictions.items()} == {
        key: labels.get(outcome)
        for key, _, outcome, is_holdout in records
        if is_holdout
    }
    model_loss = baseline_loss = 0
    for key, group, outcome, is_holdout in records:
        if is_holdout and outcome in labels:
            rate = (train_counts[group, "Y"] + 1) / (
                train_counts[group, "Y"] + train_counts[group, "N"] + 2
            )
            model_loss -= math.log(
                predictions[key].risk if outcome == "Y" else 1 - predictions[key].risk
            )
            baseline_loss -= math.log(rate if outcome == "Y" else 1 - rate)
    assert model_loss < 0.98 * baseline_loss


def test_hospitalization_model_beats_baseline_and_is_saved(spark, sample_dir, out):
    query = "SELECT case_id, disease_name, hospitalized, report_year > 2023 FROM dated_cases"
    records = query_cleaned_tables(sample_dir, query)
    assert_beats_group_rates(
        statistics.hospitalization_risk(spark, sample_dir, out), records
    )

    new_cases_df = create_feed_df(
        spark,
        CASES,
        [
            {"age_years": 30},
            {"age_years": 90},
            {"disease_name": "New", "age_years": 1e300},
        ],
    )
    scored_df = risk.HOSPITALIZATION.score(
        PipelineModel.load(f"{out}/model"), new_cases_df
    )
    young_risk, old_risk, unseen_disease_risk = (
        row.risk for row in scored_df.collect()
    )
    assert 0 < young_risk < old_risk < 1 and 0 < unseen_disease_risk < 1


def test_contact_risk_beats_exposure_setting_baseline(spark, sample_dir):
    records = query_cleaned_tables(
        sample_dir,
        """SELECT contact_id, exposure_setting, became_case, year(identified) > 2023
        FROM kept_contacts SEMI JOIN cases USING (case_id) WHERE identified NOT NULL""",
    )
    assert_beats_group_rates(
        statistics.contact_conversion_risk(spark, sample_dir), records
    )


def test_contact_risk_has_no_label_leakage(
    spark, awkward, awkward_dir, tmp_path, at_scale
):
    relabelled_contacts = [
        (
            row | {"became_case": "Y"}
            if (row["contact_date"] or "").startswith("2024")
            else row
        )
        for row in awkward["contacts"]
    ]
    relabelled_dir = write_tables(
        tmp_path, cases=awkward["cases"], contacts=relabelled_contacts
    )
    original_df, relabelled_df = (
        statistics.contact_conversion_risk(spark, data_dir)
        for data_dir in (awkward_dir, relabelled_dir)
    )
    assert original_df.count() > 50
    assert_same_rows(original_df.drop("label"), relabelled_df.drop("label"))


def test_forecast_beats_rolling_mean_baseline(spark, sample_dir):
    weekly_counts = Counter(
        query_cleaned_tables(
            sample_dir, "SELECT disease_name, week_start FROM dated_cases"
        )
    )
    forecasts = statistics.weekly_case_forecast(spark, sample_dir).collect()
    assert len(forecasts) == 52 * len(
        {disease for disease, week in weekly_counts if disease and week.year < 2024}
    )
    for disease, week, actual, rolling_mean, forecast in forecasts:
        assert actual == weekly_counts[disease, week] and 0 <= forecast < math.inf
        assert (
            rolling_mean
            == sum(
                weekly_counts[disease, week - timedelta(weeks=lag)]
                for lag in (1, 2, 3, 4)
            )
            / 4
        )
    errors = np.abs(
        [
            (row.forecast_count - row.actual_count, row.rolling_mean - row.actual_count)
            for row in forecasts
        ]
    )
    assert errors[:, 0].sum() < 0.9 * errors[:, 1].sum()


def test_forecast_depends_only_on_earlier_weeks(spark, tmp_path):
    history = make_weekly_cases(
        random.Random(4).choices(range(6), k=130), date(2022, 1, 3)
    )
    history += make_weekly_cases([2], date(2023, 12, 25), disease_name="Recent")
    surge_week = date(2024, 3, 4)
    baseline_df, surge_df = (
        statistics.weekly_case_forecast(
            spark, write_tables(tmp_path / name, cases=history + extra_cases)
        )
        for name, extra_cases in (
            ("calm", []),
            ("surging", make_weekly_cases([40, 60], surge_week)),
        )
    )
    assert_same_rows(
        *(
            df.where(df.week_start <= surge_week).drop("actual_count")
            for df in (baseline_df, surge_df)
        )
    )
    assert (
        baseline_df.where("disease_name = 'Recent' AND week_start = '2024-01-01'")
        .first()
        .rolling_mean
        == 0.5
    )


def test_seasonal_model_flags_outbreak_but_not_winter_peak(spark, tmp_path):
    first_week = date(2020, 1, 6)
    counts = np.random.default_rng(0).poisson(
        8 * np.exp(1.2 * np.cos(2 * np.pi * np.arange(208) / 52.18))
    )
    counts[130:133] += 15
    assert counts[130:133].max() < counts.max()
    rare_disease_cases = make_weekly_cases([1], first_week, disease_name="Rare")
    data_dir = write_tables(
        tmp_path, cases=make_weekly_cases(list(counts), first_week) + rare_disease_cases
    )
    alerts_df = (
        seasonal_model_alerts(spark, data_dir)
        .where("is_alert")
        .select("disease_name", "week_start")
    )
    assert_same_rows(
        alerts_df,
        [("Pox", first_week + timedelta(weeks=week)) for week in (130, 131, 132)],
    )


def test_seasonal_baseline_is_robust_to_past_outbreaks():
    weeks = np.arange(260)
    true_mean = 20 * np.exp(0.8 * np.sin(2 * np.pi * weeks / 52.18) + weeks / 500)
    counts = np.random.default_rng(1).poisson(true_mean).astype(float)
    counts[60:66] += 300
    fitted_mean, dispersion = fit_baseline(counts, weeks)
    assert np.abs(fitted_mean / true_mean - 1).max() < 0.1 and dispersion < 1.5


def make_seasonal_cases(spark, volume: int, **multipliers_by_disease: np.ndarray):
    """Generate five years of cases with a winter peak and 10% noise, scaled by each disease's weekly multipliers."""
    baseline = volume * 20 * np.exp(np.cos(2 * np.pi * np.arange(260) / 52.18))
    rng, weekly_rows = np.random.default_rng(2), []
    for disease, multipliers in multipliers_by_disease.items():
        counts = rng.poisson(
            baseline * multipliers * rng.lognormal(0, 0.1, 260)
        ).tolist()
        weekly_rows += [
            (disease, "J1", date(2020, 1, 6) + timedelta(weeks=week), n)
            for week, n in enumerate(counts)
        ]
    weekly_df = spark.createDataFrame(
        weekly_rows,
        "disease_name string, jurisdiction_id string, report_date date, n int",
    )
    return weekly_df.selectExpr("* EXCEPT (n)", "explode(array_repeat(0, n))").drop(
        "col"
    )


@pytest.mark.parametrize("volume", [1, 100])
def test_cusum_ignores_seasonality_and_detects_gradual_increase(spark, volume):
    multipliers = np.ones(260)
    multipliers[150:162] = np.linspace(1.1, 1.7, 12)
    weekly_rows = (
        cusum_alerts(
            make_seasonal_cases(spark, volume, Calm=np.ones(260), Rising=multipliers)
        )
        .orderBy("week_start")
        .collect()
    )
    baseline_rows, rising_rows = (
        [row for row in weekly_rows if row.disease_name == name]
        for name in ("Calm", "Rising")
    )
    assert len(baseline_rows) == 260 and sum(row.is_alert for row in baseline_rows) <= 1
    alert_weeks = [week for week, row in enumerate(rising_rows) if row.is_alert]
    assert alert_weeks and all(150 <= week < 164 for week in alert_weeks)
    post_alert_row = rising_rows[alert_weeks[0] + 1]
    assert post_alert_row.cusum == max(post_alert_row.excess - 1, 0)


def test_placeholder_date_does_not_affect_other_weeks(spark):
    cases_df = make_seasonal_cases(
        spark, 1, Pox=np.ones(260), Rash=1 + 2 * (np.arange(260) % 70 == 0)
    )
    placeholder_df = spark.createDataFrame(
        [("Pox", "J1", date(1900, 1, 1))], cases_df.schema
    )
    rows_with_placeholder = seasonal_alerts(cases_df.union(placeholder_df)).collect()
    assert [
        row.is_alert for row in rows_with_placeholder if row.week_start.year == 1900
    ] == [False]
    assert_same_rows(
        [row for row in rows_with_placeholder if row.week_start.year > 1900],
        seasonal_alerts(cases_df),
    )


def test_recovers_known_dispersion_despite_catch_all_id(spark, tmp_path):
    k, mean = 0.4, 1.2
    secondary_counts = [
        5_000,
        *np.random.default_rng(3).negative_binomial(k, k / (k + mean), 6_000).tolist(),
    ]
    cases = [
        {"case_id": f"C{i}", "disease_name": "Pox"}
        for i in range(len(secondary_counts))
    ]
    contacts = [
        case | {"became_case": code}
        for case, n in zip(cases, secondary_counts)
        for code in "N" + "Y" * n
    ]
    result_df = tracing.superspreading(
        spark, write_tables(tmp_path, cases=cases, contacts=contacts)
    )
    overall, without_largest = result_df.orderBy("scope").collect()
    assert (overall.traced_cases, without_largest.traced_cases) == (6_001, 6_000)
    assert (
        overall.pct_from_largest == pytest.approx(100 * 5_000 / sum(secondary_counts))
        and overall.dispersion < 0.01
    )
    assert without_largest.dispersion == pytest.approx(k, rel=0.1)


def test_recovers_known_reproduction_number_despite_placeholder_onsets(spark, tmp_path):
    def make_case(case_number: int, onset: date) -> dict:
        return {
            "case_id": f"C{case_number}",
            "disease_name": "Pox",
            "onset_date": str(onset),
            "report_date": "2024-03-01",
        }

    # Case n infects cases 2n and 2n + 1, with a serial interval of one week.
    cases = [
        make_case(n, date(2024, 1, 1) + timedelta(weeks=n.bit_length()))
        for n in range(1, 32)
    ]
    cases += [make_case(100 + n, date(1900, 1, 1 + n)) for n in range(3)]
    links = [
        {"source_case_id": f"C{n // 2}", "linked_case_id": f"C{n}"}
        for n in range(2, 32)
    ]
    links += [{"source_case_id": "C100", "linked_case_id": "C101"}]
    data_dir = write_tables(
        tmp_path, cases=cases, case_links=[link | {"link_id": 1} for link in links]
    )
    weekly_df = tracing.reproduction_numbers(spark, data_dir).select(
        "onsets", "implausible_onsets", "reproduction_number"
    )
    assert_same_rows(
        weekly_df, [(0, 3, None), (1, 0, None), *((n, 0, 2.0) for n in (2, 4, 8, 16))]
    )


def test_age_sex_estimates_match_per_case_proportional_allocation(spark, awkward_dir):
    cells = list(itertools.product(AGE_GROUPS, "MF"))
    cases_by_group = defaultdict(list)
    query = "SELECT jurisdiction_id, disease_name, age_group, sex FROM kept_cases"
    for jurisdiction, disease, age, sex in query_cleaned_tables(awkward_dir, query):
        ages = [age] if age in AGE_GROUPS else AGE_GROUPS
        sexes = [sex] if sex in ("M", "F") else "MF"
        cases_by_group[jurisdiction, disease].append(
            list(itertools.product(ages, sexes))
        )
    expected = []
    for key, cases in cases_by_group.items():
        estimates = dict.fromkeys(cells, 1.0)
        for _ in range(25):
            previous_estimates, estimates = estimates, dict.fromkeys(cells, 0.0)
            for candidate_cells in cases:
                for cell in candidate_cells:
                    estimates[cell] += previous_estimates[cell] / sum(
                        map(previous_estimates.get, candidate_cells)
                    )
        expected += [
            (*key, *cell, cases.count([cell]), value * (value >= 1e-9))
            for cell, value in estimates.items()
        ]
    assert_same_rows(statistics.age_sex_estimates(spark, awkward_dir), expected)

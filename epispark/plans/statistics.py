"""Jobs for descriptive statistics, estimates and predictions."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epispark.models import forecast, imputation, risk
from epispark.operators import delays, descriptive, frequencies
from epispark.operators.skew import find_hot_keys
from epispark.plans.inputs import read_cleaned, kept
from epispark.schemas import CASES, CONTACTS
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import temporary_table

FIRST_PREDICTED_DAY = date(2024, 1, 1)


def key_field_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for seven key fields of the cleaned cases, treating missing as its own category."""
    return descriptive.key_field_frequencies(read_cleaned(spark, data_dir, CASES))


def timed_investigation_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the statuses of investigations with a recorded duration, all of which should be closed."""
    return descriptive.timed_investigation_statuses(
        read_cleaned(spark, data_dir, CASES)
    )


def age_sex_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between age group and sex among cases."""
    return frequencies.chi_square(
        read_cleaned(spark, data_dir, CASES), "age_group", "sex"
    )


def completeness_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the completeness score, per disease."""
    return descriptive.scores_by_disease(read_cleaned(spark, data_dir, CASES))


def days_to_close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the days to close an investigation, per disease."""
    return descriptive.days_to_close_by_disease(read_cleaned(spark, data_dir, CASES))


def age_sex_estimates(
    spark: SparkSession, data_dir: str, iterations: int = 25
) -> DataFrame:
    """Estimate age-by-sex case counts per jurisdiction and disease, imputing unknown age and sex."""
    return imputation.estimate_age_sex_counts(kept(spark, data_dir, CASES), iterations)


def recent_weeks_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 30), weeks: int = 8
) -> DataFrame:
    """Nowcast the latest weekly counts per disease, adjusting for reporting delays."""
    return delays.nowcast(read_feed(spark, data_dir, CASES), as_of, weeks)


def weekly_case_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_PREDICTED_DAY,
    weeks: int = 52,
) -> DataFrame:
    """Backtest one-week-ahead forecasts per disease against actual counts and the rolling four-week average."""
    return forecast.backtest(read_cleaned(spark, data_dir, CASES), first_week, weeks)


def hospitalization_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = FIRST_PREDICTED_DAY,
) -> DataFrame:
    """Train and save a hospitalisation risk model on earlier cases, then score cases from ``score_from`` onwards."""
    output = OutputFolder.for_job(spark, output_dir, "hospitalization_risk")
    features_df = risk.build_patient_features(read_cleaned(spark, data_dir, CASES))
    return _train_and_score(
        output,
        risk.HOSPITALIZATION,
        features_df,
        "report_date",
        score_from,
        ["case_id"],
    )


def contact_conversion_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = FIRST_PREDICTED_DAY,
) -> DataFrame:
    """Train and save a contact-to-case conversion model, then score contacts from ``score_from`` onwards."""
    output = OutputFolder.for_job(spark, output_dir, "contact_conversion_risk")
    hot_keys = find_hot_keys(read_feed(spark, data_dir, CONTACTS), ["case_id"])
    features_df = risk.build_exposure_features(
        read_cleaned(spark, data_dir, CONTACTS),
        read_cleaned(spark, data_dir, CASES),
        hot_keys,
    )
    id_cols = ["contact_id", "case_id"]
    return _train_and_score(
        output,
        risk.CONTACT_CONVERSION,
        features_df,
        "contact_date",
        score_from,
        id_cols,
    )


def _train_and_score(
    output: OutputFolder,
    kind: risk.RiskModel,
    records: DataFrame,
    day: str,
    score_from: date,
    ids: list[str],
) -> DataFrame:
    with temporary_table(records) as features_df:
        with output.new_edition("model") as model_path:
            kind.train(features_df.where(col(day) < score_from)).save(model_path)
        scored_df = kind.score(
            PipelineModel.load(f"{output.path}/model"),
            features_df.where(col(day) >= score_from),
        )
        return output.table("scores", scored_df.select(*ids, "label", "risk"))

"""Tables for the descriptive study and the data-quality report, computed from cleaned cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from epispark.functions.columns import alias_columns, present, explode_rows
from epispark.operators.distributions import describe, describe_counts, value_counts
from epispark.operators.frequencies import (
    cross_tabulate,
    field_frequencies,
    one_way_frequencies,
)
from epispark.operators.shapes import add_up, literal_table

# Maps each of the study's frequency tables to its row field and optional column field.
TABULATIONS = {
    "disease": ("disease_name",),
    "disease_year": ("disease_name", "epi_year"),
    "age_sex": ("age_group", "sex"),
    "disease_hospitalized": ("disease_name", "hospitalized"),
    "disease_died": ("disease_name", "died"),
}

KEY_FIELDS = (
    "report_date",
    "onset_date",
    "age_group",
    "sex",
    "race_ethnicity",
    "hospitalized",
    "died",
)


def study_frequency_tables(cases: DataFrame) -> DataFrame:
    """Build the study's frequency tables in long format. Only the age-by-sex table includes row percentages."""
    row_pct = when(col("tabulation") == "age_sex", col("pct_row"))
    return cross_tabulate(cases, TABULATIONS).withColumn("pct_row", row_pct)


def key_field_frequencies(cases: DataFrame) -> DataFrame:
    """Build frequency tables for the key fields, counting nulls as a separate category."""
    return field_frequencies(cases, KEY_FIELDS)


def timed_investigation_statuses(cases: DataFrame) -> DataFrame:
    """Return investigation status frequencies for cases with a non-null ``days_to_close``."""
    return one_way_frequencies(
        cases.where(present("days_to_close")), "investigation_status"
    )


def scores_by_disease(cases: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the completeness score per disease."""
    return describe(
        cases.where(present("disease_name")), "completeness_score", ["disease_name"]
    ).select(
        "disease_name",
        "n",
        *alias_columns(
            mean_score="mean", median_score="p50", sd_score="sd", min_score="min"
        ),
        "p25",
        "p75",
        *alias_columns(max_score="max"),
    )


def days_to_close_by_disease(cases: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the days taken to close an investigation, per disease."""
    cases_with_duration = cases.where(present("disease_name", "days_to_close"))
    return describe(cases_with_duration, "days_to_close", ["disease_name"]).select(
        "disease_name",
        "n",
        *alias_columns(mean_days="mean", median_days="p50", sd_days="sd"),
        "p25",
        "p75",
        *alias_columns(min_days="min", max_days="max"),
    )


def scores_by_scope(cases: DataFrame) -> DataFrame:
    """Summarize the completeness score overall and per jurisdiction from a single set of value counts."""
    scope_cols = ["scope", "jurisdiction_id"]
    scopes = (
        {"scope": lit("all"), "jurisdiction_id": lit(None).cast("string")},
        {
            "scope": when(present("jurisdiction_id"), "jurisdiction"),
            "jurisdiction_id": "jurisdiction_id",
        },
    )
    # A zero-frequency placeholder ensures the overall row exists even when there are no cases.
    placeholder = literal_table(cases.sparkSession, [(0,)], "frequency bigint")
    frequencies = (
        value_counts(cases, "completeness_score", ["jurisdiction_id"])
        .unionByName(placeholder, allowMissingColumns=True)
        .select(explode_rows(scopes), "value", "frequency")
        .where(present("scope"))
    )
    return describe_counts(
        add_up(frequencies, [*scope_cols, "value"]), scope_cols, percentiles=[50]
    ).select(
        *scope_cols,
        "n",
        "n_missing",
        *alias_columns(
            mean_score="mean", median_score="p50", min_score="min", max_score="max"
        ),
    )

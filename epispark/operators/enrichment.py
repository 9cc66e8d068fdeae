"""Enrich cases with lab test, contact and jurisdiction data.

Tests and contacts are aggregated to one row per case before any join, so a catch-all case with a third of all
contacts does not cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from epispark.definitions import (
    BECAME_CASE,
    CONFIRMED,
    DIED,
    HOSPITALIZED,
    INVESTIGATION_CLOSED,
    LOST_TO_FOLLOWUP,
    MONITORING_COMPLETED,
    NEGATIVE,
    POSITIVE,
)
from epispark.functions.columns import counts, indicator, alias_columns, row_count
from epispark.operators.keys import group_for_join, join_on_id
from epispark.operators.skew import lookup_join
from epispark.schemas import JURISDICTIONS

OUTCOME_INDICATORS = {
    "hospitalized_binary": HOSPITALIZED,
    "died_binary": DIED,
    "confirmed_binary": CONFIRMED,
    "investigation_complete_binary": INVESTIGATION_CLOSED,
}

CONTACT_COUNTS = {
    "n_contacts_identified": "true",
    "n_contacts_became_case": BECAME_CASE,
    "n_lost_to_followup": LOST_TO_FOLLOWUP,
    "n_contacts_completed": MONITORING_COMPLETED,
}


def lab_summary(labs: DataFrame) -> DataFrame:
    """Aggregate lab tests per case into a test count, positive and negative flags, and minimum days to result."""
    return group_for_join(labs, "case_id").agg(
        row_count("n_lab_tests"),
        *alias_columns(
            any_positive=F.max(indicator(POSITIVE)),
            any_negative=F.max(indicator(NEGATIVE)),
            days_to_first_result=F.min("days_to_result"),
        ),
    )


def contact_summary(contacts: DataFrame) -> DataFrame:
    """Count each case's contacts and how many became cases, were lost to follow-up or completed monitoring."""
    return group_for_join(contacts, "case_id").agg(*counts(**CONTACT_COUNTS))


def with_lab_summary(cases: DataFrame, labs: DataFrame) -> DataFrame:
    """Left join ``lab_summary`` to the cases, with zero counts for cases without tests."""
    joined = join_on_id(cases, lab_summary(labs), "case_id", how="left")
    return joined.fillna(0, ["n_lab_tests", "any_positive", "any_negative"])


def with_contact_summary(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join ``contact_summary`` to the cases, with zero counts for cases without contacts."""
    joined = join_on_id(cases, contact_summary(contacts), "case_id", how="left")
    return joined.fillna(0, list(CONTACT_COUNTS))


def build_analytical_table(
    cases: DataFrame, labs: DataFrame, contacts: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Build one row per case with jurisdiction attributes, lab and contact summaries, and 0/1 outcome indicators."""
    enriched = (
        cases.withColumn("report_year", year("report_date"))
        .transform(with_lab_summary, labs)
        .transform(with_contact_summary, contacts)
        .withColumns(
            {
                name: indicator(condition)
                for name, condition in OUTCOME_INDICATORS.items()
            }
        )
    )
    jurisdiction_lookup = jurisdictions.select(*JURISDICTIONS.fields)
    joined = lookup_join(
        enriched, jurisdiction_lookup, "jurisdiction_id", "left", spread_by="case_id"
    )
    return joined.select(
        *dict.fromkeys(
            [*cases.columns, *jurisdiction_lookup.columns, *enriched.columns]
        )
    )

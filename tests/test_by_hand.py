"""Test reports against hand-calculated results on a small synthetic dataset."""

import pytest

from tests.comparison import assert_same_rows
from tests.running import run_selected_jobs
from tests.tables import write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


REPORTS = table(
    "case_id disease_name jurisdiction_id report_date onset_date age_years sex race_ethnicity data_source",
    ("A", "Pox", "J1", "2021-12-30", "2021-12-28", 30, "F", "x", "Portal"),
    ("B", "Pox", "J1", "2022-01-01", None, 49.9, "F", None, "Portal"),
    ("C", "Pox", "J2", "2022-01-19", "unknown", 41, "male", None, "Paper"),
    ("D", "Flu", "J2", "2022-01-20", None, None, "M", "x", "Paper"),
    ("E", "Flu", None, "2022-02-30", None, 4.9, None, None, None),
    ("A", "Flu", "J1", "2021-12-30", None, 30, "F", "x", "Portal"),
)
OUTCOMES = table(
    "hospitalized icu_admission died case_status investigation_status close_date "
    "outbreak_associated completeness_score",
    ("Y", "Y", None, "Confirmed", "Closed", "2022-01-04", "Y", 100),
    ("Y", "N", "Y", "Probable", "Complete", "2022-01-11", "N", 90),
    ("N", None, "N", "Confirmed", "Open", None, "N", 70),
    (None, None, "U", "Suspect", "Closed", "2022-01-20", None, None),
    ("y", None, None, "Confirmed", None, None, "Y", 96),
    ("Y", "Y", "Y", "Confirmed", "Closed", "2022-01-04", "Y", 80),
)
TABLES = {
    "cases": [report | outcome for report, outcome in zip(REPORTS, OUTCOMES)],
    "lab_results": table(
        "lab_id case_id result days_to_result",
        ("L1", "A", "Pending", 3),
        ("L1", "A", "Positive", 1),
        ("L2", "B", "Positive", 2),
        ("L3", "B", "Negative", -1),
        ("L4", "unknown", "Positive", 1),
    ),
    "contacts": table(
        "contact_id case_id exposure_setting contact_status became_case",
        ("K1", "A", "Home", "Completed", "Y"),
        ("K2", "A", "Home", "Lost to Follow-up", None),
        ("K3", "B", "Work", "Completed", "N"),
        ("K3", "D", "Home", "Completed", "Y"),
        ("K4", "unknown", "Home", "Completed", "Y"),
    ),
    "jurisdictions": table(
        "jurisdiction_id jurisdiction_name region population_2022 urban_rural_class health_department_capacity",
        ("J1", "One", "North", 30_000, "Urban", "High"),
        ("J2", "Two", "South", 60_000, "Rural", "Low"),
    ),
    "case_links": table(
        "link_id source_case_id linked_case_id",
        *(
            (link_id, *endpoints)
            for link_id, endpoints in enumerate(("AB", "AB", "AC", "BD", "CE"))
        ),
    ),
}

ONE = ("One", "North", 30_000)
TWO = ("Two", "South", 60_000)
WITHIN_EXPECTED_RANGE = "Within Expected Range"
EXPECTED = {
    "case_completeness_overview": [(6, 0, 66.7, 16.7, 16.7, 50, 16.7, 33.3)],
    "jurisdiction_completeness_status": [
        ("J1", 3, 90, 66.7, 33.3, "YELLOW"),
        ("J2", 2, 70, 50, 50, "RED"),
        (None, 1, 96, 100, 100, "GREEN"),
    ],
    "jurisdiction_missing_dates": [
        ("J1", 2, 95, 0, 1),
        ("J2", 2, 70, 0, 1),
        (None, 1, 96, 0, 1),
    ],
    "analytical_dataset": [
        ("A", "Pox", "J1", *ONE, "Urban", "High", 2021, 1, 0, 3, 2, 1, 1, 1, 0, 1, 1),
        ("B", "Pox", "J1", *ONE, "Urban", "High", 2022, 2, 1, -1, 1, 0, 0, 1, 1, 0, 1),
        ("C", "Pox", "J2", *TWO, "Rural", "Low", 2022, 0, 0, None, 0, 0, 0, 0, 0, 1, 0),
        ("D", "Flu", "J2", *TWO, "Rural", "Low", 2022, 0, 0, None, 0, 0, 0, 0, 0, 0, 1),
        ("E", "Flu", *[None] * 7, 0, 0, None, 0, 0, 0, 0, 0, 1, 0),
    ],
    "jurisdiction_summary": [
        ("J1", 2021, "Pox", 1, 1, 0, 1, 100, *ONE, 3.33),
        ("J1", 2022, "Pox", 1, 1, 1, 0, 90, *ONE, 3.33),
        ("J2", 2022, "Pox", 1, 0, 0, 1, 70, *TWO, 1.67),
        ("J2", 2022, "Flu", 1, 0, 0, 0, None, *TWO, 1.67),
    ],
    "contact_tracing_metrics": [("J1", "Pox", 2, 3, 2, 1, 1, 66.7, 33.3, 33.3)],
    "disease_year_counts": [
        ("Pox", 2021, 1, 1, 0, 0, 100),
        ("Pox", 2022, 2, 1, 1, 50, 50),
        ("Flu", 2022, 1, 0, 0, 0, 0),
    ],
    "weekly_prior_week": [
        ("Pox", "2021-W52", 2, 2, 1, 50, None, 2),
        ("Pox", "2022-W03", 1, 0, 0, 0, 2, -1),
        ("Flu", "2022-W03", 1, 0, 0, 0, None, 1),
    ],
    "age_sex_distribution": [
        ("Pox", "18-49", "F", 2, 66.7),
        ("Pox", "18-49", "U", 1, 33.3),
    ],
    "incidence_ranking": [
        ("J1", *ONE, 2021, 1, 3.3, 1),
        ("J1", *ONE, 2022, 1, 3.3, 1),
        ("J2", *TWO, 2022, 2, 3.3, 1),
    ],
    "severity_tiers": [
        ("Pox", "4 — Fatal", 1, 33.3, 49.9),
        ("Pox", "3 — ICU", 1, 33.3, 30),
        ("Pox", "1 — Not Hospitalized", 1, 33.3, 41),
        ("Flu", "1 — Not Hospitalized", 2, 100, 4.9),
    ],
    "completeness_trend": [
        (2021, "2021-W52", 1, 100, None, None, WITHIN_EXPECTED_RANGE),
        (2022, "2022-W03", 2, 70, 100, -30, "ALERT — Completeness Drop"),
        (2022, "2021-W52", 1, 90, 70, 20, WITHIN_EXPECTED_RANGE),
    ],
    "data_source_mix": [
        ("Portal", 2, 40, 95, 0),
        ("Paper", 2, 40, 70, 0),
        (None, 1, 20, 96, 1),
    ],
    "tracing_coverage": [("Pox", 3, 2, 66.7, 3, 1.5), ("Flu", 2, 0, 0, 0, None)],
    "secondary_attack_rates": [("Pox", 3, 1, 33.3, 1, 33.3)],
    "exposure_setting_mix": [("Home", 3, 75, 2, 66.7), ("Work", 1, 25, 0, 0)],
    "outbreak_case_clustering": [
        ("Pox", "J1", "Y", 1, 33.3),
        ("Pox", "J1", "N", 1, 33.3),
        ("Pox", "J2", "N", 1, 33.3),
        ("Flu", None, "Y", 1, 100),
    ],
    "large_case_run": [
        (2021, 52, "Pox", 1, 1, 0, 100),
        (2022, 52, "Pox", 1, 1, 1, 90),
        (2022, 3, "Pox", 1, 0, 0, 70),
        (2022, 3, "Flu", 1, 0, 0, None),
    ],
    "investigation_closure_curves": [
        ("J1", 5, 2, 1, 50),
        ("J1", 10, 1, 1, 0),
        ("J2", 0, 2, 1, 50),
    ],
    # Two of the three adults with Pox were admitted, so each contributes 2/3 to expected admissions.
    "standardized_admission_ratios": [
        (
            "J1",
            2,
            2,
            4 / 3,
            1.5,
            0.75 * (2**0.5 - 0.98) ** 2,
            0.75 * (3**0.5 + 0.98) ** 2,
        ),
        ("J2", 1, 0, 2 / 3, 0, 0, 1.5 * 1.98**2),
    ],
    "transmission_flows": [
        ("Pox", "J1", "J1", 1, 100 / 3),
        ("Pox", "J1", "J2", 2, 200 / 3),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_calculated_values(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


@pytest.mark.parametrize("job", ["amended_fields"])
def test_amended_fields_counts_filled_changed_and_cleared_values(results, job):
    amended_rows = [
        tuple(row.values())
        for row in results[job].result().to_pylist()
        if any(list(row.values())[-3:])
    ]
    changed_rows = [
        (field, 1, 0, 1, 0) for field in ("disease_name", "completeness_score")
    ]
    expected = [("died", 1, 1, 0, 0), *changed_rows, ("onset_date", 1, 0, 0, 1)]
    assert_same_rows([row[1:] for row in amended_rows if row[0] == "cases"], expected)

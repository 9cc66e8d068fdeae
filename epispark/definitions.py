"""Surveillance definitions shared by all jobs: code lists and SQL predicates."""

from epispark.schemas import CASES, CONTACTS, JURISDICTIONS, LAB_RESULTS

# Allowed values for each coded field. Codes must match exactly, and null is never invalid.
VALID_CODES = {
    CASES: {
        "sex": ("M", "F", "U"),
        "hospitalized": ("Y", "N", "U"),
        "icu_admission": ("Y", "N", "U"),
        "died": ("Y", "N", "U"),
        "case_status": ("Confirmed", "Probable", "Suspect"),
        "investigation_status": (
            "Open",
            "In Progress",
            "Complete",
            "Closed",
            "Unable to Complete",
        ),
        "imported_flag": ("Y", "N"),
        "outbreak_associated": ("Y", "N"),
    },
    LAB_RESULTS: {"result": ("Positive", "Negative", "Indeterminate", "Pending")},
    CONTACTS: {"became_case": ("Y", "N", "Unknown")},
}

# Replacement values for invalid codes during cleaning. Fields not listed here are left unchanged.
UNKNOWN_CODES = {
    CASES: {"sex": "U", "hospitalized": "U", "icu_admission": "U", "died": "U"},
    LAB_RESULTS: {"result": "Indeterminate"},
    CONTACTS: {"became_case": "Unknown"},
}

# The case codes that published metrics depend on.
CRITICAL_CASE_CODES = {
    field: VALID_CODES[CASES][field]
    for field in ("sex", "hospitalized", "icu_admission", "died", "case_status")
}

# Age groups and their inclusive lower bounds, in years.
AGE_GROUPS = {"0-4": 0, "5-17": 5, "18-49": 18, "50-64": 50, "65+": 65}

# The parent of each table. The foreign key has the same name as the parent's id column.
PARENT_FEEDS = {CASES: JURISDICTIONS, LAB_RESULTS: CASES, CONTACTS: CASES}

# Date column pairs where the first must be on or before the second.
ORDERED_DATES = {
    CASES: ("onset_date", "report_date"),
    LAB_RESULTS: ("collection_date", "result_date"),
}

# An investigation should be closed within this many days of the report.
CLOSURE_TARGET_DAYS = 21

# A field triggers a warning or an alert when its percentage of missing values exceeds these thresholds.
MISSING_WARNING_PCT = 10
MISSING_ALERT_PCT = 20

# Key columns that identify a local time series of case counts.
SERIES_KEYS = ("jurisdiction_id", "disease_name")

# SQL predicates for cases, followed by those for lab results and contacts.
CONFIRMED = "case_status = 'Confirmed'"
HOSPITALIZED = "hospitalized = 'Y'"
IN_INTENSIVE_CARE = "icu_admission = 'Y'"
DIED = "died = 'Y'"
OUTBREAK_ASSOCIATED = "outbreak_associated = 'Y'"
INVESTIGATION_CLOSED = "investigation_status IN ('Complete', 'Closed')"
INVESTIGATION_OPEN = "investigation_status IN ('Open', 'In Progress')"

POSITIVE = "result = 'Positive'"
NEGATIVE = "result = 'Negative'"

BECAME_CASE = "became_case = 'Y'"
MONITORING_COMPLETED = "contact_status = 'Completed'"
UNDER_MONITORING = "contact_status = 'Under Monitoring'"
LOST_TO_FOLLOWUP = "contact_status = 'Lost to Follow-up'"

ICU_WITHOUT_ADMISSION = "icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y'"
# Narrower variant that does not flag 'U' or invalid hospitalization codes.
ICU_NOT_HOSPITALIZED = "icu_admission = 'Y' AND coalesce(hospitalized, 'N') = 'N'"

# Data quality flags for case records, in output order, each mapped to (required fields, predicate).
QUALITY_FLAGS = {
    "ICU_WITHOUT_HOSP": ({"icu_admission", "hospitalized"}, ICU_WITHOUT_ADMISSION),
    "DIED_NOT_HOSP": ({"died", "hospitalized"}, "died = 'Y' AND hospitalized = 'N'"),
    "NEGATIVE_DAYS_TO_CLOSE": ({"days_to_close"}, "days_to_close < 0"),
    "IMPLAUSIBLE_AGE": ({"age_years"}, "age_years > 120"),
}

# Conditional counts shared by the full, incremental batch and streaming weekly summaries.
OUTCOME_COUNTS = {
    "case_count": "true",
    "confirmed_cases": CONFIRMED,
    "hospitalized_count": HOSPITALIZED,
    "death_count": DIED,
}

NO_ALERT = "Within Expected Range"

"""The standard analysis reports, run as a single job."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from epispark.operators import (
    case_counts,
    completeness,
    incidence,
    investigations,
    outbreaks,
    tracing,
)
from epispark.operators.cleaning import add_epi_week
from epispark.operators.enrichment import CONTACT_COUNTS, with_contact_summary
from epispark.operators.shapes import literal_table
from epispark.plans.inputs import read_cases_for_join, read_cleaned
from epispark.schemas import CONTACTS, JURISDICTIONS
from epispark.session import map_concurrently
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import temporary_table


class Analysis(NamedTuple):
    """A report definition: its operator, sort columns ('-' prefix for descending) and input tables."""

    operator: Callable[..., DataFrame]
    order: Sequence[str]
    tables: Sequence[str] = ("cases",)


SECTIONS = {
    "surveillance": {
        "disease_year_counts": Analysis(
            case_counts.yearly_counts, ["disease_name", "report_year"]
        ),
        "weekly_prior_week": Analysis(
            case_counts.against_prior_week, ["disease_name", "epi_week_label"]
        ),
        "age_sex_distribution": Analysis(
            case_counts.age_sex_distribution, ["disease_name", "age_group", "sex"]
        ),
        "incidence_ranking": Analysis(
            incidence.yearly_ranking,
            ["report_year", "incidence_rank"],
            ["cases", "jurisdictions"],
        ),
    },
    "operations": {
        "investigation_timeliness": Analysis(
            investigations.timeliness, ["pct_meeting_target"]
        ),
        "severity_tiers": Analysis(
            case_counts.severity_tiers, ["disease_name", "-severity_tier"]
        ),
        "completeness_trend": Analysis(
            completeness.weekly_trend, ["report_year", "epi_week_label"]
        ),
        "data_source_mix": Analysis(completeness.source_mix, ["-case_count"]),
    },
    "tracing": {
        "tracing_coverage": Analysis(tracing.coverage, ["-pct_cases_traced"]),
        "secondary_attack_rates": Analysis(
            tracing.attack_rates, ["-secondary_attack_rate"]
        ),
        "exposure_setting_mix": Analysis(
            tracing.setting_mix, ["-attack_rate"], ["contacts"]
        ),
    },
    "outbreak": {
        "outbreak_alerts": Analysis(outbreaks.same_week_alerts, ["-current_count"]),
        "outbreak_case_clustering": Analysis(
            outbreaks.case_clustering, ["disease_name", "-case_count"]
        ),
    },
}

# The shared tables are pruned to the columns that the analyses read.
_CONTACT_FIELDS = ("case_id", "exposure_setting", "contact_status", "became_case")
_CASE_FIELDS = (
    "disease_name",
    "jurisdiction_id",
    "data_source",
    "report_date",
    "age_years",
    "age_group",
    "sex",
    "hospitalized",
    "icu_admission",
    "died",
    "case_status",
    "investigation_status",
    "days_to_close",
    "outbreak_associated",
    "completeness_score",
)


def analysis_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = tuple(SECTIONS),
) -> DataFrame:
    """Write each report in the selected sections to its own folder and return the manifest."""
    if unknown := set(sections) - set(SECTIONS):
        raise ValueError(
            f"unknown sections {sorted(unknown)}; choose from {list(SECTIONS)}"
        )
    output = OutputFolder.for_job(spark, output_dir, "analysis_reports_run")
    section_by_report = {
        name: section for section in sections for name in SECTIONS[section]
    }
    with _shared_tables(spark, data_dir, sections) as tables:

        def publish_report(name: str) -> tuple[str, str, int]:
            analysis = SECTIONS[section_by_report[name]][name]
            report = analysis.operator(*(tables[table] for table in analysis.tables))
            order_by = [
                desc(key[1:]) if key.startswith("-") else key for key in analysis.order
            ]
            return (
                name,
                section_by_report[name],
                output.csv(name, report, [*order_by, *report.columns]),
            )

        manifest = map_concurrently(spark, publish_report, section_by_report)
    return literal_table(
        spark, manifest, "report_name string, section string, row_count bigint"
    )


@contextmanager
def _shared_tables(
    spark: SparkSession, data_dir: str, sections: Sequence[str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the input tables for ``sections``, deduplicated and joined once for reuse across reports."""
    with ExitStack() as stack:
        tables, cases, fields = {}, read_cases_for_join(spark, data_dir), _CASE_FIELDS
        if "surveillance" in sections:
            tables["jurisdictions"] = read_feed(spark, data_dir, JURISDICTIONS)
        if "tracing" in sections:
            contacts = read_cleaned(spark, data_dir, CONTACTS).select(*_CONTACT_FIELDS)
            tables["contacts"] = stack.enter_context(temporary_table(contacts))
            cases, fields = with_contact_summary(cases, tables["contacts"]), (
                *fields,
                *CONTACT_COUNTS,
            )
        tables["cases"] = add_epi_week(
            stack.enter_context(temporary_table(cases.select(*fields)))
        )
        yield tables

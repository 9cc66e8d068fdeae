"""Contact tracing and transmission chain jobs."""

from pyspark.sql import DataFrame, SparkSession

from epispark.operators import sketches, tracing, transmission
from epispark.operators.enrichment import with_contact_summary
from epispark.operators.skew import find_hot_keys
from epispark.plans import steps
from epispark.plans.inputs import read_cases_for_join, read_cleaned
from epispark.schemas import CASE_LINKS, CASES, CONTACTS
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import checkpoint, temporary_table


def contact_tracing_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish completion, secondary attack and loss-to-follow-up rates per jurisdiction and disease."""
    output = OutputFolder.for_job(spark, output_dir, "contact_tracing_metrics")
    return steps.publish_tracing_metrics(output, _summarized(spark, data_dir))


def tracing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cases with traced contacts and the contacts per traced case, by disease."""
    return tracing.coverage(_summarized(spark, data_dir))


def secondary_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute secondary attack and loss-to-follow-up rates among contacts, by the source case's disease."""
    return tracing.attack_rates(_summarized(spark, data_dir))


def exposure_setting_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact count and attack rate per exposure setting."""
    return tracing.setting_mix(read_cleaned(spark, data_dir, CONTACTS))


def top_spreading_cases(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the cases with the most secondary cases among their contacts, per disease and jurisdiction."""
    return tracing.top_spreaders(_summarized(spark, data_dir), top)


def superspreading(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Measure how concentrated each disease's transmission is in a few cases, to help prioritize tracing."""
    return tracing.spread_concentration(_summarized(spark, data_dir), share)


def contacts_under_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts under monitoring per jurisdiction and day, as a measure of tracing workload."""
    hot_keys = find_hot_keys(read_feed(spark, data_dir, CONTACTS), ["case_id"])
    return tracing.daily_workload(
        read_cleaned(spark, data_dir, CASES),
        read_cleaned(spark, data_dir, CONTACTS),
        hot_keys,
    )


def approx_cases_traced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases with tracing activity per exposure setting, by week, year and overall."""
    return sketches.distinct_cases_by_period(read_feed(spark, data_dir, CONTACTS))


def approx_heavy_contact_cases(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Find heavy-hitter case IDs in the contact feed, such as catch-all IDs and mass exposures."""
    return sketches.heavy_hitters(
        read_feed(spark, data_dir, CONTACTS), "case_id", tolerance
    )


def serial_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between symptom onset in a source case and in its secondary case, per disease."""
    return transmission.serial_intervals(
        read_feed(spark, data_dir, CASE_LINKS), read_cases_for_join(spark, data_dir)
    )


def reproduction_numbers(
    spark: SparkSession, data_dir: str, infectious_days: int = 28
) -> DataFrame:
    """Compute the weekly reproduction number per disease. Values above 1 indicate growing transmission."""
    links = read_feed(spark, data_dir, CASE_LINKS)
    cases = read_cleaned(spark, data_dir, CASES)
    is_plausible = transmission.has_plausible_onset(cases).alias("plausible")
    with temporary_table(
        cases.select("case_id", "disease_name", "onset_date", is_plausible)
    ) as onsets:
        return checkpoint(
            transmission.reproduction_numbers(links, onsets, infectious_days)
        )


def transmission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infections within and between jurisdictions to show which health departments need to coordinate."""
    return transmission.jurisdiction_flows(
        read_feed(spark, data_dir, CASE_LINKS), read_cases_for_join(spark, data_dir)
    )


def transmission_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases into clusters, the connected components of the case link graph."""
    return transmission.clusters(read_feed(spark, data_dir, CASE_LINKS))


def transmission_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index case and transmission generation of every linked case."""
    return transmission.generations(read_feed(spark, data_dir, CASE_LINKS))


def _summarized(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_contact_summary(
        read_cases_for_join(spark, data_dir), read_cleaned(spark, data_dir, CONTACTS)
    )

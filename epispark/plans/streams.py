"""Jobs that replay the stored feeds through the streaming consumers, for backfills or testing.

Results are independent of the number of ``batches``. Rerunning a job with the same ``output_dir`` resumes
from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from epispark.schemas import CASE_FILE_LINES, CASES, CONTACTS, LAB_RESULTS
from epispark.sources.arrivals import DEFAULT_BATCHES, Arrivals
from epispark.sources.outputs import resolve_job_folder
from epispark.streaming.case_counts import OutbreakAlerts, WeeklyCounts
from epispark.streaming.contact_totals import ContactTotals
from epispark.streaming.feed_health import FeedGapMonitor, QualityMonitor
from epispark.streaming.file_ingest import CaseFileIngest
from epispark.streaming.lab_matching import LabCaseMatch
from epispark.streaming.runner import replay


def stream_case_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append valid case records once and quarantine invalid lines on arrival; return an ingest summary per file."""
    consumer = CaseFileIngest(
        spark, resolve_job_folder(spark, output_dir, "stream_case_file_ingest")
    )
    return replay(
        consumer, batches, lines=Arrivals.of_feed(spark, data_dir, CASE_FILE_LINES)
    )


def stream_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain deduplicated weekly counts per disease, assigning late-arriving cases to their report week."""
    consumer = WeeklyCounts(
        spark, resolve_job_folder(spark, output_dir, "stream_weekly_counts")
    )
    return replay(
        consumer,
        batches,
        cases=Arrivals.of_feed(spark, data_dir, CASES, consumer.FIELDS),
    )


def stream_outbreak_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_count: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Emit an alert as soon as a weekly count exceeds ``factor`` times the mean of the previous four weeks."""
    consumer = OutbreakAlerts(
        spark,
        resolve_job_folder(spark, output_dir, "stream_outbreak_alerts"),
        min_count,
        factor,
    )
    return replay(
        consumer,
        batches,
        cases=Arrivals.of_feed(spark, data_dir, CASES, consumer.FIELDS),
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track daily data quality metrics for the incoming case feed, per source system."""
    consumer = QualityMonitor(
        spark, resolve_job_folder(spark, output_dir, "stream_quality_monitor")
    )
    return replay(
        consumer,
        batches,
        cases=Arrivals.of_feed(spark, data_dir, CASES, consumer.FIELDS),
    )


def stream_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    hours: float = 72.0,
) -> DataFrame:
    """Detect gaps longer than ``hours`` in each jurisdiction's case feed."""
    consumer = FeedGapMonitor(
        spark, resolve_job_folder(spark, output_dir, "stream_feed_gaps"), hours
    )
    return replay(
        consumer,
        batches,
        cases=Arrivals.of_feed(spark, data_dir, CASES, consumer.FIELDS),
    )


def stream_contact_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain contact totals per case as follow-up messages supersede earlier ones."""
    consumer = ContactTotals(
        spark, resolve_job_folder(spark, output_dir, "stream_contact_totals")
    )
    return replay(
        consumer,
        batches,
        contacts=Arrivals.of_feed(spark, data_dir, CONTACTS, consumer.FIELDS),
    )


def stream_lab_case_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    hours: int = 720,
) -> DataFrame:
    """Join positive lab results to case reports received within ``hours``, keeping unmatched results."""
    labs = Arrivals.of_feed(spark, data_dir, LAB_RESULTS, LabCaseMatch.LAB_FIELDS)
    cases = Arrivals.of_feed(spark, data_dir, CASES, LabCaseMatch.CASE_FIELDS)
    consumer = LabCaseMatch(
        spark, resolve_job_folder(spark, output_dir, "stream_lab_case_match"), hours
    )
    return replay(consumer, batches, labs=labs, cases=cases)

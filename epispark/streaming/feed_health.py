"""Monitor the case feed for data quality issues and for gaps in a jurisdiction's reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, expr, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from epispark.definitions import (
    ICU_WITHOUT_ADMISSION,
    MISSING_ALERT_PCT,
    MISSING_WARNING_PCT,
)
from epispark.functions.columns import counts, first_match, alias_columns, present
from epispark.functions.dates import MICROS_PER_HOUR, strict_date, utc_day
from epispark.functions.rates import percent
from epispark.operators.keys import keep_first
from epispark.session import run_concurrently
from epispark.sources.batch_tables import BatchTable, MergedTable
from epispark.sources.workspace import cached
from epispark.streaming.runner import Consumer, foreach_batch_writer


class QualityMonitor(Consumer):
    """Tracks data quality metrics per received day and data source.

    The state holds only one row per day and source, so no watermark is needed and late rows are never dropped.
    """

    FIELDS = (
        "data_source",
        "report_date",
        "onset_date",
        "hospitalized",
        "icu_admission",
        "received_at",
    )
    STATE_PARTITIONS = 4
    _KEY = ("received_day", "data_source")
    _SCHEMA = """received_day date, data_source string, records bigint, missing_onset bigint,
        bad_report_date bigint, icu_without_hosp bigint, late_records bigint, onset_status string"""

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 21):
        super().__init__(spark, folder)
        self.late_after_days = late_after_days
        self.figures = MergedTable(
            spark, f"{folder}/daily_quality", self._SCHEMA, self._most_complete
        )

    def writers(self, cases: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that upserts the metrics for the days updated by each batch."""
        report_date = strict_date("report_date")
        missing_pct = percent("missing_onset", "records", 1)
        status_rules = {
            "ALERT": missing_pct > MISSING_ALERT_PCT,
            "WARNING": missing_pct > MISSING_WARNING_PCT,
        }
        daily_metrics = (
            cases.withColumn("received_day", utc_day("received_at"))
            .groupBy(*self._KEY)
            .agg(
                *counts(
                    records="true",
                    missing_onset="onset_date IS NULL",
                    bad_report_date=present("report_date") & report_date.isNull(),
                    icu_without_hosp=ICU_WITHOUT_ADMISSION,
                    late_records=datediff("received_day", report_date)
                    > self.late_after_days,
                )
            )
            .withColumn("onset_status", first_match(status_rules, otherwise="OK"))
        )
        return [foreach_batch_writer(daily_metrics, self._apply, self.folder)]

    def result(self) -> DataFrame:
        """Return the metrics for all days so far, including the current day."""
        return self.figures.read()

    def _apply(self, updated_metrics: DataFrame, batch_id: int) -> None:
        with cached(updated_metrics):
            self.figures.upsert(batch_id, updated_metrics)

    def _most_complete(self, metrics: DataFrame) -> DataFrame:
        return keep_first(metrics, self._KEY, [desc("records")])


class FeedGapMonitor(Consumer):
    """Records gaps longer than ``hours`` in a jurisdiction's feed once the feed resumes.

    Batches should be processed in arrival order. Rows older than the jurisdiction's last seen row have no effect.
    """

    FIELDS = ("jurisdiction_id", "received_at")
    _GAP_SCHEMA = "jurisdiction_id string, silent_from timestamp, resumed_at timestamp, silent_hours double"

    def __init__(self, spark: SparkSession, folder: str, hours: float = 72):
        if hours <= 0:
            raise ValueError("a silence must last more than 0 hours")
        super().__init__(spark, folder)
        self.limit_micros = round(hours * MICROS_PER_HOUR)
        self.gaps = MergedTable(spark, f"{folder}/gaps", self._GAP_SCHEMA)
        self.last_heard = BatchTable(
            spark, f"{folder}/last_heard", "jurisdiction_id string, last timestamp"
        )

    def writers(self, cases: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that appends the gaps closed by each batch."""
        return [
            foreach_batch_writer(
                cases.select(*self.FIELDS).where(present("jurisdiction_id")),
                self._apply,
                self.folder,
            )
        ]

    def result(self) -> DataFrame:
        """Return all closed gaps."""
        return self.gaps.read()

    def _apply(self, cases: DataFrame, batch_id: int) -> None:
        # A time bucket as wide as the threshold cannot contain a gap, so only its first and last timestamps matter.
        bucket = expr(
            f"unix_micros(received_at) - pmod(unix_micros(received_at), {self.limit_micros:d})"
        )
        bucket_bounds = cases.groupBy("jurisdiction_id", bucket.alias("period")).agg(
            *alias_columns(first=F.min("received_at"), last=F.max("received_at"))
        )
        gap_micros = unix_micros("resumed_at") - unix_micros("silent_from")
        window = (
            Window.partitionBy("jurisdiction_id")
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_received_at = F.max("last").over(window)
        with cached(bucket_bounds):
            activity = self.last_heard.read(before=batch_id).unionByName(
                bucket_bounds, allowMissingColumns=True
            )
            gaps = (
                activity.select(
                    "jurisdiction_id",
                    *alias_columns(
                        silent_from=previous_received_at, resumed_at="first"
                    ),
                )
                .where(gap_micros > self.limit_micros)
                .withColumn("silent_hours", gap_micros / MICROS_PER_HOUR)
            )
            latest = activity.groupBy("jurisdiction_id").agg(
                F.max("last").alias("last")
            )
            run_concurrently(
                self.spark,
                lambda: self.gaps.upsert(batch_id, gaps),
                lambda: self.last_heard.replace(batch_id, latest),
            )

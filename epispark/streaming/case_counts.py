"""Streaming weekly case counts and outbreak alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_add,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from epispark.definitions import OUTCOME_COUNTS
from epispark.functions.columns import counts, present
from epispark.functions.dates import epi_week, strict_date, week_start
from epispark.operators.keys import ARRIVAL_ORDER, keep_first, prefixed_key
from epispark.operators.series import aggregate_by_report_week
from epispark.operators.shapes import add_up
from epispark.operators.skew import running_totals
from epispark.session import run_concurrently
from epispark.sources.batch_tables import MergedTable
from epispark.sources.workspace import cached
from epispark.streaming.runner import Consumer, foreach_batch_writer

_WEEK = ("disease_name", "week_start")


def first_reports(cases: DataFrame, fields: list[str]) -> DataFrame:
    """Deduplicate a stream by case, keeping ``fields`` from the first row to arrive. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary row per case within a batch. An aggregation keeps the earliest
    and partially aggregates hot keys before the shuffle. It emits every case in the batch, so the output is
    filtered to cases not seen in an earlier batch. Duplicates can arrive at any time, so state never expires.
    """
    return (
        cases.withColumn("batch_time", current_timestamp())
        .groupBy(*prefixed_key(cases, ["case_id"]))
        .agg(
            min_by(struct(*fields), struct(*ARRIVAL_ORDER)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select("case_id", "first.*")
    )


def _count_table(spark: SparkSession, path: str, count_cols: list[str]) -> MergedTable:
    schema = "disease_name string, week_start date, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    return MergedTable(spark, path, schema, partial(add_up, key=_WEEK), max_folders=1)


class WeeklyCounts(Consumer):
    """Counts cases per disease and report week. Duplicates are ignored and late reports count in their report week."""

    FIELDS = (
        "case_id",
        "disease_name",
        "report_date",
        "case_status",
        "hospitalized",
        "died",
        *ARRIVAL_ORDER,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = _count_table(
            spark, f"{folder}/weekly_counts", list(OUTCOME_COUNTS)
        )

    def writers(self, cases: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that adds each batch's new cases to the weekly counts."""
        parsed = cases.withColumn("report_date", strict_date("report_date"))
        reports = first_reports(
            parsed,
            ["disease_name", "report_date", "case_status", "hospitalized", "died"],
        )
        return [foreach_batch_writer(reports, self._apply, self.folder)]

    def result(self) -> DataFrame:
        """Return the current counts by disease, ISO year and week."""
        weekly_counts = self.counts.read().withColumns(epi_week("week_start"))
        return weekly_counts.select(
            "disease_name", "epi_year", "epi_week_num", *OUTCOME_COUNTS
        )

    def _apply(self, reports: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_by_report_week(
                reports, ["disease_name"], *counts(**OUTCOME_COUNTS)
            )
        ) as batch_counts:
            self.counts.upsert(batch_id, batch_counts)


class OutbreakAlerts(Consumer):
    """Alerts on the first report at which a week's count exceeds a multiple of the preceding weeks' mean.

    Batches must be processed in arrival order.
    """

    FIELDS = ("case_id", "disease_name", "report_date", *ARRIVAL_ORDER)
    _ALERT_SCHEMA = """disease_name string, week_start date, alert_time timestamp, trigger_case_id string,
        count_at_alert bigint, baseline_mean double"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_count: int = 5,
        factor: float = 2,
        weeks: int = 4,
    ):
        super().__init__(spark, folder)
        self.min_count = min_count
        self.factor = factor
        self.weeks = weeks
        self.counts = _count_table(spark, f"{folder}/weekly_counts", ["case_count"])
        self.alerts = MergedTable(spark, f"{folder}/alerts", self._ALERT_SCHEMA)

    def writers(self, cases: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that checks each batch's new cases against the threshold and appends any alerts."""
        with_week = cases.withColumn(
            "week_start", week_start(strict_date("report_date"))
        )
        return [
            foreach_batch_writer(
                first_reports(with_week, [*_WEEK, *ARRIVAL_ORDER]),
                self._apply,
                self.folder,
            )
        ]

    def result(self) -> DataFrame:
        """Return the first alert for each disease and week."""
        return self.alerts.read()

    def _apply(self, reports: DataFrame, batch_id: int) -> None:
        with cached(
            reports.where(present(*_WEEK)).withColumn("case_count", lit(1))
        ) as new_reports:
            candidate_alerts = self._first_crossings(
                new_reports, self.counts.read(before=batch_id)
            )
            new_alerts = candidate_alerts.join(
                self.alerts.read(before=batch_id), list(_WEEK), "left_anti"
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.upsert(batch_id, new_alerts),
                lambda: self.counts.upsert(
                    batch_id, add_up(new_reports.select(*_WEEK, "case_count"), _WEEK)
                ),
            )

    def _first_crossings(
        self, new_reports: DataFrame, previous_counts: DataFrame
    ) -> DataFrame:
        """Return the first report over the threshold per disease and week, using the counts as of its arrival.

        A report contributes to its own week's count and to the following weeks' baselines, so running totals
        per week give both values at any point in time. Counts from earlier batches have null timestamps and sort first.
        """
        is_report_week = col("weeks_on") == 0
        contributions = (
            previous_counts.unionByName(new_reports, allowMissingColumns=True)
            .withColumn("weeks_on", explode(sequence(lit(0), lit(self.weeks))))
            .withColumn("week_start", date_add("week_start", col("weeks_on") * 7))
            .withColumn("case_id", when(is_report_week, col("case_id")))
        )
        increments = {
            "count_at_alert": when(is_report_week, col("case_count")).otherwise(0),
            "baseline": when(is_report_week, 0).otherwise(col("case_count")),
        }
        count = col("count_at_alert")
        over_threshold = (
            running_totals(contributions, _WEEK, ARRIVAL_ORDER, increments)
            .withColumn("baseline_mean", col("baseline") / self.weeks)
            .where(
                present("case_id")
                & (count >= self.min_count)
                & (count > self.factor * col("baseline_mean"))
            )
        )
        return keep_first(over_threshold, _WEEK, ARRIVAL_ORDER).withColumnsRenamed(
            {"received_at": "alert_time", "case_id": "trigger_case_id"}
        )

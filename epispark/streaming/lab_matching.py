"""Streaming interval join of positive lab results and case reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from epispark.definitions import POSITIVE
from epispark.functions.columns import counts, alias_columns, present
from epispark.functions.dates import MICROS_PER_HOUR
from epispark.operators.skew import many_to_many_join, bloom_prefilter
from epispark.session import run_concurrently
from epispark.sources.batch_tables import MergedTable
from epispark.sources.workspace import cached
from epispark.streaming.runner import Consumer, foreach_batch_writer


class LabCaseMatch(Consumer):
    """Joins each positive lab result to the reports for its case received within ``hours`` before or after it.

    Rows are buffered in the ``recent`` table until the other feed's watermark passes their join window. A result
    that expires unmatched is emitted with null case columns. Each feed may be out of order by at most
    ``disorder_hours``. Batches only append to both tables: a resolved result is appended again with ``answered``
    set, and expired rows are evicted at the next compaction.

    Spark's stream-stream join partitions its state by key, so it cannot split a hot key. Joining each batch to
    the buffered rows can, and it avoids passing the rows of a large batch through the state store.
    """

    LAB_FIELDS = ("row_no", "lab_id", "case_id", "result", "received_at")
    CASE_FIELDS = ("row_no", "case_id", "disease_name", "received_at")
    _SHARED_COLUMNS = "lab_row_no bigint, case_row_no bigint, lab_id string, case_id string, disease_name string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: int = 720,
        allowed_lateness_hours: int = 24,
    ):
        if hours <= 0:
            raise ValueError("the window must last more than 0 hours")
        super().__init__(spark, folder)
        self.hours = hours
        self.disorder_hours = allowed_lateness_hours
        self.matches = MergedTable(
            spark, f"{folder}/matches", f"{self._SHARED_COLUMNS}, lag_seconds bigint"
        )
        buffer_schema = f"{self._SHARED_COLUMNS}, lab_time timestamp, case_time timestamp, answered boolean"
        self.recent = MergedTable(
            spark, f"{folder}/recent", buffer_schema, self._still_waiting
        )

    def writers(self, labs: DataFrame, cases: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that consumes both feeds and appends to ``matches``."""
        positives = labs.where(POSITIVE).select(
            "case_id",
            "lab_id",
            *alias_columns(
                lab_row_no="row_no", lab_time="received_at", answered=lit(False)
            ),
        )
        reports = cases.select(
            "case_id",
            "disease_name",
            *alias_columns(case_row_no="row_no", case_time="received_at"),
        )
        return [
            foreach_batch_writer(
                positives.unionByName(reports, allowMissingColumns=True),
                self._apply,
                self.folder,
            )
        ]

    def result(self) -> DataFrame:
        """Return all matched pairs and unmatched lab results, including those whose join window is still open."""
        return self.matches.read().unionByName(
            self.recent.read().where("NOT answered").to(self.matches.schema)
        )

    def _apply(self, new_rows: DataFrame, batch_id: int) -> None:
        buffered_rows = self.recent.stored_rows(before=batch_id).withColumn(
            "is_new", lit(False)
        )
        new_rows = new_rows.withColumn("is_new", lit(True))
        all_rows = buffered_rows.unionByName(new_rows)
        n_rows, n_new, *max_times = all_rows.agg(
            *counts(size="true", n_new="is_new"), *_max_event_times()
        ).first()
        result_expired, report_expired = self._expired(*max_times)

        join_candidates = bloom_prefilter(
            buffered_rows, new_rows, "case_id", n_new
        ).unionByName(new_rows)
        with cached(self._new_pairs(join_candidates, n_rows)) as pairs:
            new_or_expired_results = all_rows.where(
                present("lab_time") & (col("is_new") | result_expired)
            )
            lab_results = _latest_state(
                _union_by_name(new_or_expired_results, _mark_matched(pairs))
            )
            expired_unmatched = lab_results.where(result_expired & ~col("answered"))
            buffer_updates = _union_by_name(
                new_rows.where(present("case_time") & ~report_expired),
                lab_results.where(~result_expired),
                _mark_matched(
                    _latest_state(buffered_rows.where(result_expired)).where(
                        "NOT answered"
                    )
                ),
            )
            run_concurrently(
                self.spark,
                lambda: self.matches.upsert(
                    batch_id, _union_by_name(pairs, expired_unmatched)
                ),
                lambda: self.recent.upsert(batch_id, buffer_updates),
            )

    def _new_pairs(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Join new lab results to all reports, and buffered results to new reports, by case and time bucket.

        A bucket is as wide as a result's join window, so each window overlaps exactly two buckets.
        """
        max_lag_micros = self.hours * MICROS_PER_HOUR

        def make_join_key(micros_sql: str, report_is_new: str) -> Column:
            bucket = expr(f"{micros_sql} - pmod({micros_sql}, {2 * max_lag_micros:d})")
            return struct(
                "case_id",
                *alias_columns(slot=bucket, report_is_new=expr(report_is_new)),
            )

        bounds = [f"unix_micros(lab_time) {sign} {max_lag_micros:d}" for sign in "-+"]
        join_keys = array(
            *(
                make_join_key(bound, is_new)
                for bound in bounds
                for is_new in ("true", "false")
            )
        )
        lab_results = (
            _latest_state(rows.where(present("case_id", "lab_time")), "is_new")
            .withColumn("point", explode(join_keys))
            .where("is_new OR point.report_is_new")
        )
        reports = rows.where(present("case_time")).select(
            "case_row_no",
            "disease_name",
            "case_time",
            make_join_key("unix_micros(case_time)", "is_new").alias("point"),
        )
        return (
            many_to_many_join(
                lab_results,
                reports,
                "point",
                ("lab_row_no", "case_row_no"),
                max_rows=max_rows,
            )
            .where(
                F.abs(unix_micros("case_time") - unix_micros("lab_time"))
                <= max_lag_micros
            )
            .withColumn(
                "lag_seconds", unix_seconds("case_time") - unix_seconds("lab_time")
            )
            .select(*self.matches.schema.names, "lab_time")
        )

    def _still_waiting(self, buffered_rows: DataFrame) -> DataFrame:
        result_expired, report_expired = self._expired(
            *buffered_rows.agg(*_max_event_times()).first()
        )
        lab_results = _latest_state(
            buffered_rows.where(present("lab_time") & ~result_expired)
        )
        return _union_by_name(
            buffered_rows.where(present("case_time") & ~report_expired), lab_results
        )

    def _expired(
        self, max_lab_micros: int | None, max_case_micros: int | None
    ) -> tuple[Column, Column]:
        return self._passed("lab_time", max_case_micros), self._passed(
            "case_time", max_lab_micros
        )

    def _passed(self, time_col: str, other_feed_max_micros: int | None) -> Column:
        """Return a non-null condition: whether the other feed's watermark has passed the row's join window."""
        retention_micros = (self.hours + self.disorder_hours) * MICROS_PER_HOUR
        return coalesce(
            unix_micros(time_col) + retention_micros < lit(other_feed_max_micros),
            lit(False),
        )


def _max_event_times() -> list[Column]:
    return [unix_micros(F.max("lab_time")), unix_micros(F.max("case_time"))]


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _mark_matched(lab_results: DataFrame) -> DataFrame:
    return lab_results.withColumn("answered", lit(True))


def _latest_state(lab_results: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate lab results, setting ``answered`` if it is true for any of a result's rows."""
    group_cols = ["lab_row_no", "lab_id", "case_id", "lab_time", *extra_cols]
    return lab_results.groupBy(*group_cols).agg(F.max("answered").alias("answered"))

"""Test that incremental and streaming results are unaffected by batching, restarts and reruns."""

import itertools
from datetime import timedelta
from pathlib import Path

import pytest

from epispark.plans.catalog import JOBS
from epispark.schemas import CASES, CONTACTS
from epispark.sources import filesystem
from epispark.streaming.case_counts import WeeklyCounts
from epispark.streaming.contact_totals import ContactTotals
from epispark.streaming.lab_matching import LabCaseMatch
from epispark.streaming.runner import start, read_parquet_stream
from tests.comparison import assert_matches_sql, assert_same_rows, query_cleaned_tables
from tests.tables import START_TIMESTAMP, format_case_line, create_feed_df, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_batch_commit(monkeypatch, table_name: str, nth: int) -> None:
    """Simulate a crash after a table's ``nth`` batch is written but before its commit marker is created."""
    original_create_file = filesystem.create_file
    marker_counter = itertools.count(1)

    def create_file_or_crash(spark, path: str, text: str = "") -> None:
        if f"/{table_name}/_done/" in path and next(marker_counter) == nth:
            raise SimulatedCrash("stopped for the test")
        original_create_file(spark, path, text)

    monkeypatch.setattr(filesystem, "create_file", create_file_or_crash)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("incremental_case_load", "cases"),
        ("weekly_summary_refresh", "counts"),
        ("weekly_summary_refresh", "versions"),
        ("stream_weekly_counts", "weekly_counts"),
        ("stream_outbreak_alerts", "alerts"),
        ("stream_quality_monitor", "daily_quality"),
        ("stream_feed_gaps", "gaps"),
        ("stream_contact_totals", "counts"),
        ("stream_case_file_ingest", "receipts"),
        ("stream_lab_case_match", "matches"),
        ("stream_lab_case_match", "recent"),
        ("weekly_summary_refresh", "taken"),
    ],
)
def test_resumes_after_crash_with_different_batch_count(
    spark, awkward_dir, out, monkeypatch, job, table
):
    crash_before_batch_commit(monkeypatch, table, nth=2)
    with pytest.raises(Exception, match="stopped for the test"):
        JOBS[job](spark, awkward_dir, out, batches=60)
    assert_matches_sql(JOBS[job](spark, awkward_dir, out, batches=1), job, awkward_dir)
    assert_matches_sql(JOBS[job](spark, awkward_dir, out), job, awkward_dir)


@pytest.mark.parametrize("job", ["stream_lab_case_match", "incremental_case_load"])
def test_rerun_processes_new_feed_rows(spark, awkward, awkward_dir, tmp_path, out, job):
    initial_feeds = {
        name: [row for row in awkward[name] if row["received_at"].year < 2024]
        for name in ("cases", "lab_results")
    }
    initial_dir = write_tables(tmp_path / "earlier", **initial_feeds)
    assert_matches_sql(JOBS[job](spark, initial_dir, out, batches=2), job, initial_dir)
    assert_matches_sql(JOBS[job](spark, awkward_dir, out, batches=2), job, awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        "incremental_case_load",
        "weekly_summary_refresh",
        "stream_weekly_counts",
        "stream_contact_totals",
    ],
)
def test_rerun_processes_timestamp_ties_and_late_arrivals(spark, tmp_path, out, job):
    base_row = {
        "disease_name": "Pox",
        "report_date": "2020-12-01",
        "case_id": "A",
        "received_at": START_TIMESTAMP,
    }
    initial_rows = [base_row, base_row | {"case_id": "B"}]
    all_rows = [
        *initial_rows,
        base_row | {"case_id": "tied"},
        base_row | {"case_id": "late", "received_at": START_TIMESTAMP - timedelta(9)},
    ]
    for name, rows in (
        ("first", initial_rows),
        ("grown", all_rows),
        ("same", all_rows),
    ):
        data_dir = write_tables(tmp_path / name, cases=rows, contacts=rows)
        assert_matches_sql(JOBS[job](spark, data_dir, out, batches=1), job, data_dir)


def test_late_row_does_not_create_feed_gap(spark, tmp_path, out):
    rows = [
        {"jurisdiction_id": "J1", "received_at": START_TIMESTAMP + timedelta(days)}
        for days in (0, 2, 4, 6, 8, 1, 10)
    ]
    for row_count in (5, 7):
        gaps_df = JOBS["stream_feed_gaps"](
            spark,
            write_tables(tmp_path / str(row_count), cases=rows[:row_count]),
            out,
            batches=1,
        )
    assert gaps_df.collect() == []


def test_ingest_loads_new_file_that_sorts_before_processed_files(spark, tmp_path, out):
    (tmp_path / "case_files").mkdir()
    for name, case_ids in (("north", "AB"), ("east", "CDE")):
        lines = ["header", *(format_case_line(case_id=case_id) for case_id in case_ids)]
        (tmp_path / "case_files" / f"{name}.csv").write_text("\n".join(lines))
        receipts_df = JOBS["stream_case_file_ingest"](
            spark, str(tmp_path), out, batches=1
        )
    assert_same_rows(receipts_df, [("north.csv", 2, 0, 1), ("east.csv", 3, 0, 1)])
    assert_same_rows(spark.read.parquet(f"{out}/accepted").select("case_id"), "ABCDE")


def test_contact_totals_handle_out_of_order_updates_across_batches(
    spark, awkward, awkward_dir, out
):
    totals = ContactTotals(spark, out).totals
    updates_df = create_feed_df(spark, CONTACTS, awkward["contacts"]).select(
        *ContactTotals.FIELDS
    )
    for batch_id in (*range(17), 16, 17):
        totals.apply(batch_id, updates_df.where(f"row_no % 18 = {batch_id}"))
    assert len(totals.versions.folders()) == len(totals.counts.folders()) == 2
    totals.apply(18, updates_df)
    assert_matches_sql(totals.counts.read(), "stream_contact_totals", awkward_dir)


def test_constrained_load_resumes_without_duplicates(
    spark, awkward_dir, out, monkeypatch
):
    job = "constrained_table_load"
    crash_before_batch_commit(monkeypatch, "rejected/contacts", nth=1)
    with pytest.raises(SimulatedCrash):
        JOBS[job](spark, awkward_dir, out)
    assert_matches_sql(JOBS[job](spark, awkward_dir, out), job, awkward_dir)


def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, out, monkeypatch
):
    job = "upsert_case_deliveries"
    crash_before_batch_commit(monkeypatch, "cases", nth=2)
    with pytest.raises(SimulatedCrash):
        JOBS[job](spark, awkward_dir, out)
    merged_df = JOBS[job](spark, awkward_dir, out)
    assert_matches_sql(merged_df, job, awkward_dir)
    assert_same_rows(
        JOBS[job](spark, awkward_dir, out).drop("merge_action"),
        merged_df.drop("merge_action"),
    )
    batch_dfs = [
        spark.read.parquet(str(batch_dir))
        for batch_dir in Path(out, "cases").glob("add_[1-9]*")
    ]
    assert [batch_df.count() for batch_df in batch_dfs] == [
        merged_df.where("merge_action != 'kept'").count()
    ] * 2
    quarantine_predicate = (
        "line_no > 1 AND line_text != '' AND (NOT sound OR fields[1] IS NULL)"
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine/add_*").select("line_id", "line_text"),
        query_cleaned_tables(
            awkward_dir,
            f"SELECT line_id, line_text FROM split_lines WHERE {quarantine_predicate}",
        ),
    )


def test_ingest_writes_each_record_exactly_once(spark, awkward_dir, out):
    for _ in range(2):
        JOBS["stream_case_file_ingest"](spark, awkward_dir, out)
    data_lines_sql = "FROM split_lines WHERE line_no > 1 AND line_text != ''"
    assert_same_rows(
        spark.read.parquet(f"{out}/accepted").select(
            "line_id", "_source_file", "case_id", "age_years"
        ),
        query_cleaned_tables(
            awkward_dir,
            f"SELECT line_id, file_name, fields[1], fields[8]::DOUBLE {data_lines_sql} AND sound",
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine").select("line_id", "line_text"),
        query_cleaned_tables(
            awkward_dir, f"SELECT line_id, line_text {data_lines_sql} AND NOT sound"
        ),
    )


def test_lab_matching_uses_inclusive_bounds_and_evicts_expired_state(
    spark, tmp_path, out
):
    def make_row(days: int, micros: int = 0, **fields) -> dict:
        return {
            "received_at": START_TIMESTAMP + timedelta(days=days, microseconds=micros),
            "case_id": "A",
        } | fields

    labs = [make_row(days, result="Positive") for days in (100, 200, 400)]
    cases = [
        make_row(70, -1),
        make_row(70),
        make_row(130),
        make_row(130, 1),
        make_row(400, case_id="B"),
    ]
    result_df = JOBS["stream_lab_case_match"](
        spark, write_tables(tmp_path, lab_results=labs, cases=cases), out, batches=9
    )
    max_lag_seconds = 30 * 86_400
    assert_same_rows(
        result_df.select("lab_row_no", "lag_seconds"),
        [(1, -max_lag_seconds), (1, max_lag_seconds), (2, None), (3, None)],
    )
    assert_same_rows(
        LabCaseMatch(spark, out).recent.read().select("lab_row_no", "case_row_no"),
        [(3, None), (None, 5)],
    )


def test_streaming_consumer_processes_new_files(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    consumer = WeeklyCounts(spark, out)
    (query,) = start(
        consumer, {"cases": read_parquet_stream(spark, str(landing_dir), CASES.schema)}
    )

    def write_and_process(*reports: tuple[str, str]):
        rows = [
            {"case_id": case_id, "disease_name": "Pox", "report_date": report_date}
            for case_id, report_date in reports
        ]
        create_feed_df(spark, CASES, rows).coalesce(1).write.mode("append").parquet(
            str(landing_dir)
        )
        query.processAllAvailable()
        return consumer.result().select("epi_year", "epi_week_num", "case_count")

    try:
        assert_same_rows(
            write_and_process(("A", "2024-01-10"), ("A", "2024-02-10")), [(2024, 2, 1)]
        )
        assert_same_rows(
            write_and_process(("A", "2024-03-10"), ("late", "2021-01-01")),
            [(2024, 2, 1), (2020, 53, 1)],
        )
    finally:
        query.stop()

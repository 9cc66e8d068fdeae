"""Test how much data jobs scan, shuffle and write, using Spark event logs."""

import json
import random
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from epispark.operators.constraints import TABLE_CONSTRAINTS
from epispark.operators.skew import BROADCAST_BYTES_SETTING
from epispark.plans.catalog import JOBS
from epispark.plans.loading import (
    constrained_table_load,
    load_sender_files,
    profile_raw_files,
)
from epispark.schemas import CASES
from epispark.session import session_settings
from epispark.sources.csv_files import load_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.running import LARGE_SCALE_CONF
from tests.tables import START_TIMESTAMP, format_case_line, write_tables


@contextmanager
def logged_events(spark, folder) -> Iterator[list[dict]]:
    """Capture Spark events emitted within the block. The yielded list is populated on exit."""
    folder.mkdir()
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "test").read_text().splitlines())


def get_scan_column_counts(events: list[dict], file_name: str) -> list[int]:
    """Return the number of columns read by each scan of the given file."""
    plans = (
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    )
    scans = (
        node
        for plan in plans
        for node in plan.split("\n\n")
        if f"/{file_name}]" in node
    )
    return [int(scan.partition("Output [")[2].partition("]")[0] or 0) for scan in scans]


def sum_task_metric(events: list[dict], group: str, name: str) -> int:
    return sum(
        event["Task Metrics"][group][name]
        for event in events
        if "Task Metrics" in event
    )


@pytest.mark.parametrize(
    ("job", "wide_scans"), [("quality_checks_run", 1), ("validation_suite", 2)]
)
def test_jobs_avoid_redundant_wide_scans_of_cases(
    spark, awkward_dir, tmp_path, job, wide_scans
):
    """Validation needs one scan to count all violations and a second to write the duplicate rows."""
    with logged_events(spark, tmp_path / "events") as events:
        JOBS[job](spark, awkward_dir).collect()
    assert (
        sum(
            column_count > 7
            for column_count in get_scan_column_counts(events, "cases.parquet")
        )
        == wide_scans
    )


@pytest.mark.parametrize(
    "job",
    [
        "stream_lab_case_match",
        "stream_contact_totals",
        "weekly_summary_refresh",
        "upsert_case_deliveries",
    ],
)
def test_incremental_batch_does_not_shuffle_or_rewrite_history(
    spark, tmp_path, out, job
):
    def write_feeds(name: str, size: int) -> str:
        fields = {
            "disease_name": "Pox",
            "report_date": "2020-12-01",
            "result": "Positive",
        }
        rows = [
            fields
            | {
                "case_id": f"C{n % 5_000}",
                "received_at": START_TIMESTAMP + timedelta(minutes=n),
            }
            for n in range(size)
        ]
        lines = [
            {
                "line_id": n,
                "file_name": "f.csv",
                "line_no": n,
                "line_text": format_case_line(case_id=f"C{n}"),
            }
            for n in range(4_990, size)
        ]
        return write_tables(
            tmp_path / name,
            cases=rows,
            lab_results=rows,
            contacts=rows,
            case_file_lines=lines,
        )

    JOBS[job](spark, write_feeds("history", 5_000), out)
    updated_dir = write_feeds("grown", 5_006)
    with logged_events(spark, tmp_path / "events") as events:
        result_df = JOBS[job](spark, updated_dir, out)
    assert 0 < sum_task_metric(events, "Output Metrics", "Records Written") < 200
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        < 1_000
    )
    assert_matches_sql(result_df, job, updated_dir)


def test_cleaning_and_analytical_dataset_share_one_shuffle_of_cases(
    spark, tmp_path, at_scale
):
    child_rows = [{"case_id": "ID-1"}]
    input_dir = write_tables(
        tmp_path, cases=[{}] * 2_000, lab_results=child_rows, contacts=child_rows
    )
    with logged_events(spark, tmp_path / "events") as events:
        JOBS["analytical_dataset"](spark, input_dir)
    assert (
        2_000
        <= sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        < 2_100
    )


def test_valid_csv_lines_are_staged_once_and_not_shuffled(spark, tmp_path, out):
    """The generated text is random, so each written copy takes at least 2 MB even after compression."""
    rng = random.Random(3)
    valid_lines = [f"C{n},{rng.randbytes(200).hex()}" for n in range(10_000)]
    multiline_records = [f'S{n},"two\nlines"' for n in range(50)]
    (tmp_path / CASES.csv_name).write_text(
        "\n".join(["case_id,report_source", *valid_lines, *multiline_records])
    )
    header_only_broadcast_conf = LARGE_SCALE_CONF | {BROADCAST_BYTES_SETTING: "1000"}
    with session_settings(spark, header_only_broadcast_conf), logged_events(
        spark, tmp_path / "events"
    ) as events:
        outcomes_df = load_sender_files(spark, str(tmp_path), out)
    assert_same_rows(outcomes_df, [("cases", CASES.csv_name, "loaded", 10_050)])
    assert sum_task_metric(events, "Output Metrics", "Bytes Written") < 5_000_000
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        < 5_000
    )


def test_staged_csv_lines_do_not_repeat_their_header(spark, tmp_path, out):
    lines = [
        ",".join(CASES.fields),
        *(format_case_line(case_id=f"C{n}") for n in range(100)),
    ]
    (tmp_path / "north.csv").write_text("\n".join(lines))
    assert (
        load_csv(spark, str(tmp_path / "north.csv"), CASES.schema, out).count() == 100
    )
    staged_rows = pq.read_table(out).to_pylist()
    assert (
        len(staged_rows) == 101
        and sum("'case_id', 'disease_code'" in str(row) for row in staged_rows) == 1
    )


def test_constrained_load_shuffles_only_rows_with_potential_key_violations(
    spark, tmp_path, out
):
    """The generated text is random, so shuffling a full table writes at least 1 MB even after compression."""

    def write_feeds(name: str, size: int) -> str:
        rng = random.Random(5)
        tables = {}
        for constraints in TABLE_CONSTRAINTS[:3]:
            valid_row = dict.fromkeys(constraints.not_null, "x") | {
                "case_status": "Suspect",
                "result": "Positive",
            }
            tables[constraints.feed.name] = [
                valid_row
                | dict.fromkeys(
                    ["data_source", "lab_name", "contact_status"],
                    rng.randbytes(500).hex(),
                )
                | {
                    "case_id": f"ID-{n + 1}",
                    constraints.feed.id_column: f"ID-{n if n % 100 else n - 1}",
                }
                | ({constraints.not_null[-1]: None} if n % 150 == 1 else {})
                for n in range(size)
            ]
        return write_tables(tmp_path / name, **tables)

    initial_dir = write_feeds("first", 2_000)
    updated_dir = write_feeds("grown", 2_400)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with logged_events(spark, tmp_path / "events") as events:
            outcomes_df = constrained_table_load(spark, initial_dir, out)
        assert_matches_sql(outcomes_df, "constrained_table_load", initial_dir)
        assert_matches_sql(
            constrained_table_load(spark, updated_dir, out),
            "constrained_table_load",
            updated_dir,
        )
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Bytes Written")
        < 1_500_000
    )


def test_profiling_reads_staged_fields_once_and_prunes_file_path_columns(
    spark, tmp_path
):
    lines = [
        "case_id,report_source",
        *(f"C{n},x" for n in range(10)),
        'S1,"two\nlines"',
    ]
    (tmp_path / CASES.csv_name).write_text("\n".join(lines))
    with logged_events(spark, tmp_path / "events") as events:
        profile_df = profile_raw_files(spark, str(tmp_path))
    expected = [("case_id", 11, 22), ("report_source", 11, 19), ("row_no", 11, None)]
    assert_same_rows(
        profile_df.select("column_name", "row_count", "total_chars"), expected
    )
    plans = (
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    )
    read_schemas = re.findall("ReadSchema: (.*)", "".join(plans))
    assert (
        sum(
            "counter:" in schema and "report_source:" in schema
            for schema in read_schemas
        )
        == 1
    )
    assert not any(
        "file_path:string" in schema or "file_name:" in schema
        for schema in read_schemas
    )

"""Test the outputs that jobs write in addition to their result DataFrame."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from epispark.cli import build_parser, main
from epispark.plans import analyses, cleaning, quality, runs
from epispark.plans.catalog import JOBS, equivalent_sql
from epispark.plans.inputs import register_views
from epispark.schemas import CASES, CORE_FEEDS
from epispark.sources.csv_files import LOAD_TIME, SOURCE_FILE
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    query_cleaned_tables,
    run_sql,
)
from tests.tables import write_tables


def assert_csv_matches_job(spark, path: str, job: str, data_dir: str) -> int:
    expected = run_sql(data_dir, equivalent_sql(job))
    options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
    assert_same_rows(
        spark.read.csv(path, from_arrow_schema(expected.schema), **options), expected
    )
    return expected.num_rows


def read_csv_rows(path: str) -> list[dict]:
    return [
        row
        for file in sorted(Path(path).glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def csv_dir(awkward, tmp_path_factory) -> str:
    """Write the edge-case tables as raw CSVs: one file per feed, source columns only, ordered by ``row_no``."""
    data_dir = tmp_path_factory.mktemp("csv")
    for feed in CORE_FEEDS:
        with open(data_dir / feed.csv_name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, feed.fields, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(
                sorted(awkward[feed.name], key=lambda row: row.get("row_no", 0))
            )
    return str(data_dir)


def test_surveillance_run_from_csv(spark, csv_dir, awkward_dir, out):
    assert_matches_sql(
        runs.surveillance_run(spark, csv_dir, out), "surveillance_run", awkward_dir
    )
    for table_name in ("cases", "lab_results", "contacts"):
        stored_df = spark.read.parquet(f"{out}/processed/{table_name}_clean")
        ((_, source_file),) = (
            stored_df.select(LOAD_TIME, SOURCE_FILE).distinct().collect()
        )
        assert source_file == f"{table_name}_raw.csv"
        assert_matches_sql(
            stored_df.drop(LOAD_TIME, SOURCE_FILE), f"clean_{table_name}", awkward_dir
        )
    analytical_df = spark.read.parquet(f"{out}/processed/analytical_dataset")
    for job in ("analytical_dataset", "clean_cases"):
        expected = run_sql(awkward_dir, equivalent_sql(job))
        assert_same_rows(analytical_df.select(expected.column_names), expected)
    for path, job in {
        "validation/checks": "validation_suite",
        "validation/missingness_*": "missingness_report",
        "reports/weekly_case_summary": "weekly_case_summary",
        "reports/jurisdiction_summary": "jurisdiction_summary",
        "reports/contact_tracing_metrics": "contact_tracing_metrics",
        "situation_report/disease_summary": "situation_report",
        "situation_report/epidemic_curve": "epidemic_curve",
        "situation_report/most_missing_fields": "most_missing_fields",
    }.items():
        assert_csv_matches_job(spark, f"{out}/{path}", job, awkward_dir)
    assert len(read_csv_rows(f"{out}/reports/missingness_cases_clean")) == 25


def test_surveillance_run_with_only_cases_feed(spark, awkward_dir, tmp_path):
    (tmp_path / "cases.parquet").write_bytes(
        Path(awkward_dir, "cases.parquet").read_bytes()
    )
    summary = runs.surveillance_run(spark, str(tmp_path)).first()
    assert summary.analytical_rows == summary.kept_cases > 0 == summary.kept_labs


def test_large_case_run_from_cli_is_idempotent(spark, csv_dir, awkward_dir, out):
    for _ in range(2):
        assert (
            main(
                [
                    "large_case_run",
                    "--input",
                    csv_dir,
                    "--output",
                    out,
                    "--format",
                    "csv",
                ]
            )
            == 0
        )
    for path in ("result", "weekly_summary"):
        assert_csv_matches_job(spark, f"{out}/{path}", "large_case_run", awkward_dir)
    for job in ("jurisdiction_missing_dates", "key_field_completeness"):
        assert_csv_matches_job(spark, f"{out}/{job}", job, awkward_dir)
    ((deduplicated_count, onset_after_report_count),) = query_cleaned_tables(
        awkward_dir, "SELECT count(*), count_if(onset > reported) FROM kept_cases"
    )
    assert json.loads(Path(out, "run_figures.json").read_text()) == {
        "rows_read": 900,
        "duplicates_removed": 900 - deduplicated_count,
        "onset_after_report": onset_after_report_count,
    }
    assert (
        read_csv_rows(f"{out}/weekly_preview")
        == read_csv_rows(f"{out}/weekly_summary")[:10]
    )
    assert {
        row["column_name"]: row["data_type"] for row in read_csv_rows(f"{out}/schema")
    }["age_years"] == "double"


def test_cli_fails_without_input(spark, tmp_path, out):
    assert main(["large_case_run", "--input", str(tmp_path), "--output", out]) == 1


def test_cli_exposes_all_jobs_and_their_parameters():
    parser = build_parser()
    path_args = ["--input", "in", "--output", "out"]
    assert all(parser.parse_args([job, *path_args]).job == job for job in JOBS)
    args = parser.parse_args(["rolling_four_week_alerts", *path_args, "--k", "2.5"])
    assert (args.weeks, args.k) == (4, 2.5)


def test_analysis_reports_match_standalone_jobs(spark, awkward_dir, out):
    outbreak_manifest_df = analyses.analysis_reports_run(
        spark, awkward_dir, out, sections=["outbreak"]
    )
    assert {path.name for path in Path(out).iterdir()} == {
        row.report_name for row in outbreak_manifest_df.collect()
    }
    manifest = analyses.analysis_reports_run(spark, awkward_dir, out).collect()
    assert len(manifest) == 13
    for name, _, row_count in manifest:
        assert row_count == assert_csv_matches_job(
            spark, f"{out}/{name}", name, awkward_dir
        )
    source_counts = [
        int(row["case_count"]) for row in read_csv_rows(f"{out}/data_source_mix")
    ]
    assert source_counts == sorted(source_counts, reverse=True)
    with pytest.raises(ValueError, match="unknown sections"):
        analyses.analysis_reports_run(spark, awkward_dir, out, sections=["finance"])


def test_descriptive_statistics_run_writes_reports(spark, awkward_dir, out):
    runs.descriptive_statistics_run(spark, awkward_dir, out)
    assert_csv_matches_job(
        spark, f"{out}/frequency_tables", "descriptive_statistics_run", awkward_dir
    )
    for job in ("completeness_score_summary", "days_to_close_summary"):
        assert_csv_matches_job(spark, f"{out}/{job}", job, awkward_dir)
    assert [
        len(read_csv_rows(f"{out}/{name}"))
        for name in ("first_cases", "age_sex_chi_square")
    ] == [5, 1]


def test_quality_report_and_checks(spark, awkward_dir, out):
    runs.quality_report_run(spark, awkward_dir, out)
    runs.quality_checks_run(spark, awkward_dir, out)
    assert_csv_matches_job(
        spark,
        f"{out}/investigation_statuses",
        "timed_investigation_statuses",
        awkward_dir,
    )
    for job in (
        "key_field_frequencies",
        "case_completeness_overview",
        "jurisdiction_completeness_status",
        "duplicate_case_ids",
        "orphan_lab_case_ids",
    ):
        assert_csv_matches_job(spark, f"{out}/{job}", job, awkward_dir)


def test_processed_tables_can_be_exported_as_csv(spark, awkward_dir, out):
    cleaning.analytical_dataset(spark, awkward_dir, out, also_csv=True)
    assert_csv_matches_job(
        spark, f"{out}/csv/contacts_clean", "clean_contacts", awkward_dir
    )
    assert len(list(Path(out, "csv").iterdir())) == 4


def test_cleaned_tables_can_be_queried_in_sql(spark, awkward_dir):
    register_views(spark, awkward_dir)
    assert_matches_sql(
        spark.sql("SELECT * EXCEPT (row_no, received_at) FROM cases"),
        "clean_cases",
        awkward_dir,
    )
    assert spark.table("cases_raw").count() == 900


def test_cleaning_reports_change_metrics(spark, tmp_path, out):
    cases = [
        {"case_id": "A", "report_date": "2021-02-30", "sex": "x", "age_years": 130},
        {"case_id": "A", "onset_date": "unknown", "died": "yes"},
        {"case_id": "B", "age_years": 3, "age_group": "65+"},
    ]
    data_dir = write_tables(tmp_path, cases=cases)
    cleaning.clean_cases(spark, data_dir, out)
    metrics = {
        name: n
        for name, n in json.loads(Path(out, "cases_cleaning.json").read_text()).items()
        if n
    }
    expected_changes = {
        "report_date_nulled": 1,
        "sex_replaced": 1,
        "age_group_derived": 1,
        "rows_flagged": 1,
    }
    assert metrics == {
        "rows_read": 3,
        "rows_removed": 1,
        "rows_kept": 2,
        **expected_changes,
    }
    dry_run_df = cleaning.cleaning_dry_run(spark, data_dir).where("affected_rows > 0")
    assert_same_rows(
        dry_run_df, [("cases", effect, n, 2) for effect, n in expected_changes.items()]
    )


def test_validation_skips_missing_columns_and_writes_duplicates(spark, tmp_path, out):
    (tmp_path / CASES.csv_name).write_text("case_id,sex\nA,M\nB,x\nA,F\n")
    expected = [("duplicate", "cases", "case_id", 2, 3), ("code", "cases", "sex", 1, 3)]
    assert_same_rows(quality.validation_suite(spark, str(tmp_path), out), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/duplicates_cases").select("row_no", "sex"),
        [(1, "M"), (3, "F")],
    )


def test_constraint_audit_counts_every_violation_per_row(spark, tmp_path):
    valid_row = {
        "case_id": "A",
        "specimen_type": "Swab",
        "test_type": "Strip",
        "result": "Pending",
        "lab_name": "L",
    }
    labs = [
        valid_row,
        valid_row | {"result": "pos", "lab_name": None},
        valid_row | {"result": None},
    ]
    violated_constraints = [
        ("check", "result"),
        ("not_null", "result"),
        ("not_null", "lab_name"),
    ]
    assert_same_rows(
        quality.constraint_audit(spark, write_tables(tmp_path, lab_results=labs)).where(
            "violations > 0"
        ),
        [("lab_results", *constraint, 1, 3) for constraint in violated_constraints],
    )

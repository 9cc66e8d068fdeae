"""Tests for ingesting senders' CSV files. All malformed values and files are synthetic."""

import logging
import random

import pytest

from epispark.plans.loading import constrained_table_load, load_sender_files
from epispark.schemas import CASES, CONTACTS
from epispark.session import session_settings
from epispark.sources.csv_files import (
    LOAD_OUTCOME,
    SOURCE_FILE,
    load_csv,
    open_csv,
    write_csv,
)
from tests.comparison import assert_same_rows
from tests.running import LARGE_SCALE_CONF
from tests.tables import create_feed_df, write_tables

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8000"}


@pytest.fixture(params=["small", "large"])
def file_size(spark, request):
    """Run the test with default settings and with large-scale settings that read files in many splits."""
    with session_settings(
        spark,
        SMALL_PARTITION_CONF | LARGE_SCALE_CONF if request.param == "large" else {},
    ):
        yield


def test_csv_round_trip_preserves_values(spark, out, file_size):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(',"\\\n\r\t #a\0é😀', k=rng.randint(1, 5)))
        for _ in range(2_000)
    ]
    rows = [
        {"exposure_setting": text, "days_monitored": rng.random()}
        for text in (*texts, "NA", "null", None)
    ]
    original_df = create_feed_df(spark, CONTACTS, rows)
    write_csv(original_df, out)
    assert_same_rows(
        load_csv(spark, out, CONTACTS.schema).select(original_df.columns), original_df
    )


def test_quarantines_malformed_lines_without_losing_records(
    spark, tmp_path, file_size, caplog
):
    valid_entries = [(f"C{n},M,{n}", "loaded", (f"C{n}", "M", n)) for n in range(1_500)]
    embedded_csv = "holds\nC0,F,7\n\ncase_id,sex,age_years\n"
    entries = [
        ('x,"cut', "damaged", None),
        *valid_entries,
        ('5" pipe', "damaged", None),
        ('y,"cut again', "damaged", None),
        ('A,"two\r\nlines",1e1', "loaded", ("A", "two\r\nlines", 10)),
        (f'B,"{embedded_csv}""",2', "loaded", ("B", f'{embedded_csv}"', 2)),
        # The second line of the first record and the first line of the next would also parse as one record.
        ('"C\n",F,3', "loaded", ("C\n", "F", 3)),
        ('",F,\n",F,4', "loaded", (",F,\n", "F", 4)),
        ("\ufeffcase_id,sex,age_years", "repeated_header", None),
        ("x,y", "damaged", None),
        ("x,y,1,z", "damaged", None),
        ("", "empty", None),
        *(
            (f"N,U,{text}", "bad_number", ("N", "U", None))
            for text in ("abc", "NaN", "1e999", "7d")
        ),
    ]
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["case_id,sex,age_years", *(entry[0] for entry in entries)]),
        newline="",
    )
    (tmp_path / "b.csv").write_text('"age_years",died,case_id\n5,Y,D\n')
    with caplog.at_level(logging.WARNING):
        table = open_csv(spark, str(tmp_path), CASES.schema)

    expected_loaded = []
    expected_quarantined = []
    line_no = 2
    for text, outcome, values in entries:
        expected_loaded += [(line_no - 1, *values, None, "a.csv")] if values else []
        expected_quarantined += (
            [("a.csv", line_no, outcome, text)] if outcome != "loaded" else []
        )
        line_no += 1 + text.count("\n")
    loaded_df = table.rows().select(
        "row_no", "case_id", "sex", "age_years", "died", SOURCE_FILE
    )
    assert_same_rows(
        loaded_df, [*expected_loaded, (line_no - 1, "D", None, 5, "Y", "b.csv")]
    )
    assert_same_rows(table.quarantine(), expected_quarantined)
    assert "'damaged': 5" in caplog.text


def test_preserves_record_like_lines_inside_quoted_values(spark, tmp_path, file_size):
    embedded_lines = [
        "007,x,1e1,C0,2024-01-02\r",
        "+8,, 2.50 , é ,2024-01-02T03:04:05+01:00",
        ",,,,",
        '9,"",1,C1,2024-01-02',
    ]
    multiline_value = "\n".join(["see", *embedded_lines, "above"])
    record = f'1,y,old,"{multiline_value}",2024-01-03'
    lines = [
        "row_no,,age_years,case_id,received_at",
        record,
        '"2","z","5","B","2024-01-04"',
    ]
    (tmp_path / "a.csv").write_text("sex,case_id,row_no\nF,A,0\n")
    (tmp_path / "b.csv").write_text("\n".join(lines), newline="")
    table = open_csv(spark, str(tmp_path), CASES.schema)
    expected = [
        (0, "A", "loaded"),
        (1, multiline_value.replace('""', '"'), "bad_number"),
        (2, "B", "loaded"),
    ]
    assert_same_rows(
        table.rows(with_outcome=True).select("row_no", "case_id", LOAD_OUTCOME),
        expected,
    )
    assert_same_rows(table.quarantine(), [("b.csv", 2, "bad_number", record)])


def test_large_file_is_split_across_tasks(spark, tmp_path, out):
    (tmp_path / "large.csv").write_text(
        "\n".join(["case_id,sex", *(f"C{n},M" for n in range(6_000))])
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            len(
                load_csv(
                    spark, str(tmp_path / "large.csv"), CASES.schema, out
                ).inputFiles()
            )
            > 3
        )


@pytest.mark.parametrize("first_line", ["C1,M", "case_id,case_id", 'case_id,"sex', ""])
def test_rejects_file_without_valid_header(spark, tmp_path, first_line):
    (tmp_path / "a.csv").write_text("case_id,sex\nC0,M\n")
    (tmp_path / "b.csv").write_text(f"{first_line}\nC2,F\n")
    with pytest.raises(ValueError, match="b.csv does not start with a header"):
        load_csv(spark, str(tmp_path), CASES.schema)


def test_infers_schema_from_all_values(spark, tmp_path):
    lines = [
        "\ufeffname,small,large,ratio,day,blank",
        "1,1,1,1,2024-01-02,",
        "b,,9999999999,0.5,2024-01-03,",
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines))
    loaded_df = load_csv(spark, str(tmp_path / "list.csv"))
    assert [dtype for _, dtype in loaded_df.dtypes[:6]] == [
        "string",
        "int",
        "bigint",
        "double",
        "date",
        "string",
    ]
    assert loaded_df.columns[0] == "name"
    assert [
        row[1]
        for row in loaded_df.select("_load_timestamp", SOURCE_FILE).distinct().collect()
    ] == ["list.csv"]


def test_load_reports_outcomes_per_file_and_preserves_raw_lines(spark, tmp_path, out):
    (tmp_path / CASES.csv_name).write_text(
        "row_no,case_id,age_years\n1,A,3\n2,B,old\nthree,C,4\n"
    )
    outcomes_df = load_sender_files(spark, str(tmp_path), out)
    assert_same_rows(
        outcomes_df,
        [
            ("cases", CASES.csv_name, outcome, 1)
            for outcome in ("loaded", "bad_number", "damaged")
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/cases").select("case_id", "age_years"),
        [("A", 3), ("B", None)],
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine/cases").select(
        "line_no", "raw_line"
    )
    assert_same_rows(quarantine_df, [(3, "2,B,old"), (4, "three,C,4")])


def test_constrained_load_adds_no_duplicates_when_new_file_sorts_first(
    spark, tmp_path, out
):
    write_tables(tmp_path / "empty")
    cases_dir = tmp_path / "in" / CASES.csv_name
    cases_dir.mkdir(parents=True)
    for name in ("lab_results", "contacts", "jurisdictions"):
        (cases_dir.parent / f"{name}.parquet").write_bytes(
            (tmp_path / "empty" / f"{name}.parquet").read_bytes()
        )
    header = "case_id,disease_code,disease_name,report_source,jurisdiction_id,investigation_status,data_source"
    header += ",case_status"
    for name, case_ids in (("north", "ABC"), ("east", "DA")):
        (cases_dir / f"{name}.csv").write_text(
            "\n".join(
                [header, *(f"{case_id},x,x,x,x,x,x,Suspect" for case_id in case_ids)]
            )
        )
        outcomes_df = constrained_table_load(spark, str(cases_dir.parent), out)
    assert_same_rows(outcomes_df, [("cases", "loaded", 4), ("cases", "primary_key", 1)])

"""Test input discovery, output publishing and batch storage."""

import logging
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, expr

from epispark.operators.shapes import add_up, literal_table
from epispark.schemas import CASE_FILE_LINES, CASES, CONTACTS, JURISDICTIONS
from epispark.session import session_settings
from epispark.sources.batch_tables import BatchTable, MergedTable
from epispark.sources.csv_files import load_csv, load_raw_tables
from epispark.sources.feeds import read_feed
from epispark.sources.outputs import OutputFolder
from epispark.sources.workspace import shared_folder, temporary_table
from tests.comparison import assert_same_rows


def test_skips_missing_tables_and_rejects_empty_tables(spark, tmp_path, caplog):
    (tmp_path / JURISDICTIONS.csv_name).write_text("jurisdiction_id\nJ1\n")
    with caplog.at_level(logging.WARNING):
        assert list(load_raw_tables(spark, str(tmp_path))) == [JURISDICTIONS]
    assert "skipping cases" in caplog.text
    for content in ("", "case_id\n"):
        (tmp_path / CASES.csv_name).write_text(content)
        with pytest.raises(ValueError, match="no rows"):
            load_raw_tables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path), CONTACTS)


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path):
    for file_index in range(3):
        records = (
            f'C{file_index * 500 + n},"{chr(10) * (n % 4)}x"' for n in range(500)
        )
        (tmp_path / f"part-{file_index}.csv").write_text(
            "\n".join(["case_id,report_source", *records])
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        loaded_df = load_csv(spark, str(tmp_path), CASES.schema)
    assert [row.case_id for row in loaded_df.orderBy("row_no").collect()] == [
        f"C{n}" for n in range(1_500)
    ]


def test_delivered_files_are_read_as_numbered_lines(spark, tmp_path):
    case_files_dir = tmp_path / CASE_FILE_LINES.csv_name
    case_files_dir.mkdir()
    (case_files_dir / "a.csv").write_text("head\n\none\n")
    (case_files_dir / "b.csv").write_text("head\r\ntwo")
    expected = [(1, "a.csv", 1, "head"), (2, "a.csv", 2, ""), (3, "a.csv", 3, "one")]
    expected += [(4, "b.csv", 1, "head"), (5, "b.csv", 2, "two")]
    assert_same_rows(read_feed(spark, str(tmp_path), CASE_FILE_LINES), expected)


def test_republishing_replaces_and_archives_previous_version(spark, out):
    output = OutputFolder(spark, out)
    output.table("numbers", spark.range(3))
    assert output.table("numbers", spark.range(5)).count() == 5
    assert spark.read.parquet(f"{out}/_replaced/numbers/*").count() == 3


@pytest.mark.parametrize("kind", ["table", "csv"])
def test_failed_write_preserves_previous_version(spark, out, kind):
    publish = getattr(OutputFolder(spark, out), kind)
    publish("numbers", spark.range(3))
    original_paths = sorted(Path(out).rglob("*"))
    with pytest.raises(Exception, match="failing for the test"):
        publish(
            "numbers",
            spark.range(5).select(
                expr("if(id = 4, raise_error('failing for the test'), id) AS id")
            ),
        )
    assert (
        sorted(Path(out).glob("numbers/**/*")) == original_paths[1:]
        and not Path(out, "_replaced").exists()
    )


def test_csv_report_is_sorted_across_part_files(spark, out, at_scale):
    assert (
        OutputFolder(spark, out).csv(
            "numbers", spark.range(100).repartition(4), [desc("id")]
        )
        == 100
    )
    files = sorted(Path(out, "numbers").glob("*.csv"))
    assert len(files) > 1
    assert [
        int(line) for file in files for line in file.read_text().split()[1:]
    ] == list(range(99, -1, -1))


def test_batch_writes_are_idempotent_and_ordered(spark, out):
    table = BatchTable(spark, out, "id bigint")
    assert table.read().count() == 0
    for batch_id in (-5, 10, 10):
        table.append(batch_id, spark.range(2))
    table.replace(200, spark.range(1))
    assert (table.batches(), table.read(before=200).count(), table.read().count()) == (
        [-5, 10, 200],
        4,
        1,
    )
    with pytest.raises(ValueError):
        table.append(30, spark.range(2))


def test_merged_table_compacts_to_stay_within_max_folders(spark, out):
    table = MergedTable(
        spark, out, "key string, n bigint", partial(add_up, key=["key"]), max_folders=2
    )
    for batch_id in range(6):
        table.upsert(
            batch_id,
            literal_table(spark, [("a", 1), (None, batch_id)], "key string, n bigint"),
        )
        assert len(table.folders()) <= 2 and len(table.batches()) <= 4
    assert_same_rows(table.read(), [("a", 6), (None, 15)])


def test_temporary_table_uses_shared_folder_and_is_cleaned_up(spark):
    with temporary_table(spark.range(3)) as temp_df:
        file_path = Path(temp_df.inputFiles()[0].removeprefix("file:")).resolve()
        assert file_path.is_relative_to(
            Path(shared_folder(spark).removeprefix("file:")).resolve()
        )
    assert not file_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)

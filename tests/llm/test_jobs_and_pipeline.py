import re

import duckdb
import pytest
from pyspark.sql.functions import avg, col, length

import corpus_pipeline
from epispark.cli import main
from epispark.llm import jobs
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_tuples,
    documents,
    apply_random_edits,
    sort_rows,
    split,
    with_clashing_columns,
    words,
)


@pytest.mark.parametrize(
    "job", [jobs.shard_layout, jobs.archive_contents, jobs.near_duplicate_groups]
)
def test_job_matches_equivalent_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(jobs.equivalent_sql(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, sample_dir).select(expected.column_names), expected)


def test_quality_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    verdicts = jobs.quality_verdicts(spark, sample_dir)
    verdicts.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    labels = jobs.read_table(spark, sample_dir, "labels")
    labelled = verdicts.join(labels, "doc_id").where("toxic = 0 AND n_words >= 20")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_job_runs_from_cli(spark, sample_dir, out):
    assert (
        main(
            ["shard_layout", "--input", sample_dir, "--output", out, "--n-shards", "3"],
            jobs.JOBS,
        )
        == 0
    )
    assert as_tuples(
        spark.read.parquet(f"{out}/result").where("slot = 0"), "shard"
    ) == [(0,), (1,), (2,)]


def write_inputs(spark, input_dir, rows: list[tuple], benchmark_text: str) -> str:
    docs = with_clashing_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    docs.write.parquet(str(input_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, out, byte_bpe, plain_ids
):
    original = words("original", 200)
    benchmark_text = " ".join(words("item", 30))
    unique_text = " ".join(words("own", 80))
    texts = {
        1: " ".join(original),
        2: "BUY NOW!!! " * 30,
        3: apply_random_edits(original, 0, 1),
        4: " ".join([*original[20:90], unique_text]),
        5: " ".join([*words("leaking", 50), benchmark_text]),
    }
    input_dir = write_inputs(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS], benchmark_text
    )
    segments = corpus_pipeline.run(spark, input_dir, out)

    valid_rows = [row for row in EDGE_CASE_ROWS if len(split(row[1])) >= 20]
    expected = {
        "quality_rules": [(n, texts[n]) for n in (1, 3, 4, 5)] + valid_rows,
        "near_dedup": [*((n, texts[n]) for n in (1, 4, 5)), *set(valid_rows)],
        "substring_dedup": [
            (1, texts[1]),
            (4, unique_text),
            (5, texts[5]),
            *set(valid_rows),
        ],
        "decontamination": [(1, texts[1]), (4, unique_text), *set(valid_rows)],
    }
    for stage, rows in expected.items():
        stage_output = spark.read.parquet(f"{out}/{stage}")
        assert (
            stage_output.dtypes == jobs.read_table(spark, input_dir, "documents").dtypes
        )
        assert as_tuples(stage_output, "doc_id", "text", "n_chars") == sort_rows(
            (*row, len(row[1])) for row in rows
        )
    token_counts = [
        (doc_id, len(plain_ids(byte_bpe, text)) + 1)
        for doc_id, text in expected["decontamination"]
    ]
    assert as_tuples(segments.where("start = 0"), "doc_id", "doc_tokens") == sort_rows(
        token_counts
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, [], "an item of five words")
        ).collect()
        == []
    )

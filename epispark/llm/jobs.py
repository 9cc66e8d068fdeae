"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` and, for some jobs, ``pages``, ``benchmark`` or ``labels``. Tokenizer files
are resolved against the ``TOKENIZER_DIR`` environment variable unless a job is given an absolute path.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, size

from epispark.functions.columns import alias_columns
from epispark.llm import (
    decontamination,
    near_duplicates,
    packing,
    passages,
    quality,
    scoring,
    sharding,
    token_files,
    warc,
)
from epispark.llm.frames import text_or_empty
from epispark.sources.filesystem import exists, total_bytes
from epispark.sources.outputs import resolve_job_folder
from epispark.sources.workspace import checkpoint

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single file with one row group is repartitioned to avoid processing it in one task."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = total_bytes(spark, f"{data_dir}/documents.parquet")
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if (
        n_partitions > 1
        and size_bytes < _ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(n_partitions, "doc_id")
    return docs


def tokenizer_path(name: str) -> str:
    """Resolve a tokenizer filename against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def equivalent_sql(job_name: str) -> str:
    """Return a DuckDB query that reproduces the job's result as far as SQL allows, assuming unique ids."""
    return (files("epispark.llm") / "sql" / f"{job_name}.sql").read_text("utf-8")


def build_content_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> tuple[quality.Rule, ...]:
    """Return the style rules, plus a toxic-word blocklist rule learned from ``labels`` if that table exists."""
    has_labels = exists(spark, f"{data_dir}/labels.parquet")
    blocked_words = (
        quality.learn_blocked_words(docs, read_table(spark, data_dir, "labels"))
        if has_labels
        else []
    )
    return (
        (*quality.STYLE_RULES, quality.blocked_words_rule(blocked_words))
        if blocked_words
        else quality.STYLE_RULES
    )


def document_scores(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Compute each document's probability and code length under a model trained on the corpus with a 1/7 holdout."""
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scoring.score_documents(read_documents(spark, data_dir), is_holdout, depth)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails the base rules, and whether it passes all filters."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    evaluated = quality.add_text_metrics(
        quality.apply_cascade(docs, build_content_rules(spark, docs, data_dir))
    )
    n_words = col("n_words")
    base_failed = quality.is_too_short(n_words) | quality.is_repetitive(
        col("n_repeat_words"), n_words
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & col("rejected_by").isNull(),
    }
    return evaluated.withColumns(quality_flags).drop("text", "rejected_by")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether its id is retained after deduplication."""
    groups = near_duplicates.find_near_duplicates(
        read_documents(spark, data_dir), shingle_words
    )
    return groups.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    ).drop("row_key")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Find spans of at least ``min_words`` words that are duplicated from earlier documents, and their sources."""
    config = passages.Likeness(min_words=min_words)
    return passages.find_repeated_passages(
        read_documents(spark, data_dir), config
    ).drop("row_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contaminated documents, with each matching benchmark item and its coverage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return matches.withColumn("n_tiles", size("tiles")).drop("row_key", "tiles")


def build_packed_segments(
    docs: DataFrame, tokenizer: str = PACKING_TOKENIZER, length: int = 1024
) -> DataFrame:
    """Pack the documents and return one row per segment, with its token ``ids`` and their checksum."""
    segments = packing.explode_segments(
        packing.pack_documents(docs, tokenizer_path(tokenizer), length=length)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_layout(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    length: int = 1024,
) -> DataFrame:
    """Pack the documents into sequences of ``length`` tokens and return the position of each segment."""
    return build_packed_segments(
        read_table(spark, data_dir, "documents"), tokenizer, length
    ).drop("ids")


def shard_layout(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return the shard and slot of each document, with its size and checksum.

    ``law`` records the sharding strategy, which balances shards by bytes. ``grown_shard`` is always null, because
    adding a shard would shift every shard boundary.
    """
    metrics = alias_columns(
        size=sharding.text_size(), text_crc32=crc32(text_or_empty().cast("binary"))
    )
    doc_metrics = checkpoint(
        read_table(spark, data_dir, "documents").select("doc_id", *metrics)
    )
    return sharding.assign_shards(
        doc_metrics, n_shards, ["doc_id", "text_crc32"], "size"
    ).select(
        *doc_metrics.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKEN_FILE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and return one row per document."""
    output_path = resolve_job_folder(spark, output_dir, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_path, tokenizer_path(tokenizer), end_id=end_id
    )
    return (
        token_files.read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def archive_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to compressed WARC files, then read them back and return one row per record."""
    output_path = resolve_job_folder(spark, output_dir, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    return warc.read_archives(spark, output_path).drop("url", "payload")


JOBS = {
    job.__name__: job
    for job in (
        document_scores,
        quality_verdicts,
        near_duplicate_groups,
        repeated_passages,
        benchmark_leaks,
        sequence_layout,
        shard_layout,
        token_file_contents,
        archive_contents,
    )
}

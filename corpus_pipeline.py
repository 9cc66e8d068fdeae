"""Corpus preparation pipeline, from raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, regardless of name. Every stage handles nulls, empty or very long texts,
duplicate rows and empty tables; see the underlying operators for the behavior in each case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epispark.llm import jobs
from epispark.llm.decontamination import drop_contaminated
from epispark.llm.near_duplicates import drop_near_duplicates
from epispark.llm.passages import remove_repeated_passages
from epispark.llm.quality import BASE_RULES, drop_rejected
from epispark.sources.outputs import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_rejected(
        docs, BASE_RULES + jobs.build_content_rules(spark, docs, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words from all but their first document, and recompute ``n_chars``."""
    deduped_df = remove_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its token ids."""
    return jobs.build_packed_segments(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` (by default the cluster's
    shared directory), then read back as input to the next stage.
    """
    output = OutputFolder.for_job(spark, output_dir, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs

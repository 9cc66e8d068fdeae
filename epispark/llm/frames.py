"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    translate,
    xxhash64,
)

from epispark.functions.columns import ColumnOrName, column, alias_columns
from epispark.operators.skew import lookup_join
from epispark.session import session_settings
from epispark.sources.workspace import temporary_folder, write_and_read

Materializer = Callable[[DataFrame], DataFrame]

# Composite key that identifies a document even when ids are not unique. Rows that match on both are duplicates.
DOCUMENT_KEYS = ("doc_id", "row_key")

_MATERIALIZE_CONF = {
    # Shuffle files are no longer needed once the result is materialized to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Hash the document id and text into a non-null join key."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Project the documents to ``doc_id``, ``row_key`` and ``text``."""
    return docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), row_key=row_key(), text=text_or_empty()
        )
    )


def nest_columns(rows: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return rows.select(struct("*").alias("row"), *alias_columns(**extra_columns))


def unnest_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``nest_columns`` and keep ``result_columns``, which replace any input columns of the same name."""
    input_columns = rows.schema["row"].dataType.names
    columns = {
        name.lower(): col("row").getField(name).alias(name) for name in input_columns
    }
    return rows.select(
        *(columns | {name: col(name) for name in result_columns}).values()
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest the document columns in ``row`` and join ``results`` on ``doc_id`` and ``row_key``.

    ``results`` is broadcast if it is small enough, which avoids shuffling the text. Note that it is read twice.
    """
    keyed = nest_columns(
        docs,
        document=struct(
            *alias_columns(doc_id=col("doc_id").cast("long"), row_key=row_key())
        ),
    )
    lookup = results.withColumn("document", struct(*DOCUMENT_KEYS)).drop(*DOCUMENT_KEYS)
    return lookup_join(keyed, lookup, "document", how, spread_by=None)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def bounded_sample(rows: DataFrame, max_rows: int, hash_column: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows from across the table by hashing ``hash_column``."""
    sample_hash = pmod(xxhash64(hash_column), lit(1 << 52))
    fraction = min(1.0, max_rows / max(rows.count(), 1))
    return (
        rows.where(sample_hash < fraction * (1 << 52))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def repartition_and_sort(
    rows: DataFrame, key: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Repartition by ``key`` and sort partitions by ``key`` and ``order``, so a task can process many small groups."""
    return rows.repartition(*key).sortWithinPartitions(*key, *order)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet on shared storage until the context exits.

    Materialized results are not recomputed after executor loss, and readers benefit from column pruning.
    """
    table_ids = count()
    with temporary_folder(spark, label) as temp_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            with session_settings(spark, _MATERIALIZE_CONF):
                return write_and_read(rows, f"{temp_dir}/{next(table_ids)}")

        yield materialize

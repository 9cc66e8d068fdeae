"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from epispark.functions.columns import Condition, counts
from epispark.session import is_local
from epispark.sources.filesystem import qualify_path, temporary_subfolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the session's checkpoint folder.

    Where it is unset, a local session gets a temporary folder. On a cluster there is no safe guess.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if folder is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="epispark-")
        if not f"{checkpoint_dir}/".startswith(f"{qualify_path(spark, folder)}/"):
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/epispark/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a folder in shared storage and deletes it on exit."""
    return temporary_subfolder(spark, f"{shared_folder(spark)}/epispark", prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. Useful for aggregates that several steps read."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *counts(rows="true"))),
        observation.get["rows"],
    )


def write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table with the given writer ``options`` and read it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def counted_table(
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
    **conditions: Condition,
) -> tuple[DataFrame, dict[str, int]]:
    """Write a table under ``folder``, collecting the total (``rows``) and per-condition counts in the same pass.

    Iterative algorithms use this instead of ``checkpoint``, which propagates the optimizer's size estimate from
    one join to the next until query planning stalls.
    """
    observation = Observation()
    observed = rows.observe(observation, *counts(rows="true", **conditions))
    return (
        write_and_read(observed, f"{folder}/{uuid.uuid4().hex}", options),
        observation.get,
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a Parquet table that is deleted on exit, so each reader benefits from column pruning."""
    with temporary_folder(rows.sparkSession, "staged") as folder:
        yield write_and_read(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()

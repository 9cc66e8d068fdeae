"""Write a job's results as named outputs in a single output folder."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from epispark.functions.columns import ColumnOrName, column, row_count
from epispark.sources import filesystem
from epispark.sources.csv_files import write_csv
from epispark.sources.workspace import checkpoint_and_count, new_folder

log = logging.getLogger(__name__)

ARCHIVE = "_replaced"
_REPORT_ROWS_PER_FILE = 100_000


def resolve_job_folder(
    spark: SparkSession, output_path: str | None, job_name: str
) -> str:
    """Return ``output_path`` if given, otherwise a unique path in the cluster's shared folder."""
    folder = (
        new_folder(spark, job_name)
        if output_path is None
        else str(output_path).rstrip("/")
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


class OutputFolder:
    """A job's output folder. Writing to an existing name replaces that output and never appends.

    A new version is fully staged before it replaces the previous one, so a failed write leaves the existing output
    intact. The previous version is archived under ``_replaced``, so even writing to the wrong path loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_path: str | None, job_name: str
    ) -> OutputFolder:
        """Return the output folder at ``output_path``, or at a new unique path if none is given."""
        return cls(spark, resolve_job_folder(spark, output_path, job_name))

    def section(self, name: str) -> OutputFolder:
        """Return a subfolder for a group of outputs."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        with self.new_edition(name) as path:
            rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}")
        return written.select(*map(column, rows.columns)) if partition_by else written

    def csv(
        self, name: str, rows: DataFrame, order: Sequence[ColumnOrName] = ()
    ) -> int:
        """Write CSV with a header, sorted by ``order`` within and across files, and return the row count."""
        observation = Observation()
        ordered = rows.orderBy(*order) if order else rows
        with self.new_edition(name) as path:
            write_csv(ordered.observe(observation, row_count("rows")), path)
        return observation.get["rows"]

    def report(
        self, name: str, rows: DataFrame, order: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Checkpoint an aggregate, write it as CSV and return exactly the rows that were written."""
        checkpointed, n_rows = checkpoint_and_count(rows)
        self.csv(
            name, checkpointed.coalesce(1 + n_rows // _REPORT_ROWS_PER_FILE), order
        )
        return checkpointed

    def figures(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log run metrics and write them as JSON."""
        log.info("%s: %s", name, metrics)
        with self.new_edition(f"{name}.json") as path:
            filesystem.create_file(self.spark, path, json.dumps(metrics, indent=2))

    @contextmanager
    def new_edition(self, name: str) -> Iterator[str]:
        """Yield a staging path. On success, archive any existing output and move the staged one into place."""
        path = f"{self.path}/{name}"
        with filesystem.temporary_subfolder(
            self.spark, self.path, "_unfinished"
        ) as staging_folder:
            yield f"{staging_folder}/edition"
            if filesystem.exists(self.spark, path):
                version_id = (
                    f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
                )
                filesystem.move(
                    self.spark, path, f"{self.path}/{ARCHIVE}/{name}/{version_id}"
                )
            filesystem.move(self.spark, f"{staging_folder}/edition", path)

"""Parquet tables with exactly-once batch writes, for incremental loads and streaming sinks.

Each batch is written to its own folder and committed by creating an empty marker file named after that folder.
Writes are therefore atomic, as a failure never exposes a partial batch, and idempotent, as rewriting a
committed batch is a no-op. A table supports only one writer at a time.

Data is never deleted. The markers in ``_superseded`` identify the folders that the table no longer needs.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epispark.operators.shapes import empty_table
from epispark.sources import filesystem


class _Batch(NamedTuple):
    number: int
    replaces_all: bool
    folder: str


class BatchTable:
    """A table that each batch appends to or overwrites. Batch IDs must increase but need not be consecutive."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def batches(self) -> list[int]:
        """Return the sorted IDs of committed batches whose markers have not been archived."""
        return sorted({batch.number for batch in self._done()})

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append ``rows`` unless the batch is already committed, and return the batch's stored rows."""
        return self._scan([self._write(batch_id, rows, replaces_all=False)])

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` unless this overwrite is already committed."""
        self._write(batch_id, rows, replaces_all=True)
        self._retire(before=batch_id)

    def folders(self, before: int | None = None) -> list[str]:
        """Return the Parquet folders of the current snapshot, or of the one preceding batch ``before``."""
        committed = [
            batch for batch in self._done() if before is None or batch.number < before
        ]
        start = max(
            (i for i, batch in enumerate(committed) if batch.replaces_all), default=0
        )
        return [batch.folder for batch in committed[start:]]

    def stored_rows(self, before: int | None = None) -> DataFrame:
        """Return all rows in the table's ``folders``, without merging."""
        return self._scan(self.folders(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``."""
        return self.stored_rows(before)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _done(self) -> list[_Batch]:
        committed = []
        for name in filesystem.list_names(self.spark, f"{self.path}/_done"):
            mode, batch_id, _attempt_id = name.split("_")
            committed.append(
                _Batch(int(batch_id), mode == "all", f"{self.path}/{name}")
            )
        return sorted(committed)

    def _retire(self, before: int) -> None:
        """Archive the markers of folders that are no longer needed, even to retry batch ``before``."""
        required_folders = self.folders(before)
        for batch in self._done():
            if batch.number < before and batch.folder not in required_folders:
                name = batch.folder.rpartition("/")[2]
                filesystem.move(
                    self.spark,
                    f"{self.path}/_done/{name}",
                    f"{self.path}/_superseded/{name}",
                )

    def _write(self, batch_id: int, rows: DataFrame, replaces_all: bool) -> str:
        for committed in self._done():
            if (committed.number, committed.replaces_all) == (batch_id, replaces_all):
                return committed.folder
            if committed.number > batch_id:
                raise ValueError(
                    f"batch {batch_id} cannot follow batch {committed.number} in {self.path}"
                )
        mode = "all" if replaces_all else "add"
        name = f"{mode}_{batch_id}_{uuid.uuid4().hex[:12]}"
        rows.to(self.schema).write.parquet(f"{self.path}/{name}")
        filesystem.create_file(self.spark, f"{self.path}/_done/{name}")
        return f"{self.path}/{name}"


class MergedTable(BatchTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``merge`` reduces rows from multiple batches to one per key, for example by keeping the latest or summing.
    It can be omitted if keys never repeat. Each batch writes only its own rows, so a small batch does not
    rewrite a large table. Once the table has ``max_folders`` folders, the next upsert compacts them
    into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_folders: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self._max_folders = max_folders

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys, unless the batch is already committed."""
        if len(self.folders(before=batch_id)) < self._max_folders:
            self.append(batch_id, rows)
        else:
            self.replace(
                batch_id,
                self.merge(
                    self.stored_rows(before=batch_id).unionByName(rows.to(self.schema))
                ),
            )

    def compact(self) -> None:
        """Compact the table if it exceeds ``max_folders``. Use after ``append``, which never compacts."""
        if len(self.folders()) > self._max_folders:
            self.replace(self.batches()[-1], self.read())

    def read(self, before: int | None = None) -> DataFrame:
        """Read one row per key from the current snapshot, or from the one preceding batch ``before``."""
        folders = self.folders(before)
        return (
            self.merge(self._scan(folders)) if len(folders) > 1 else self._scan(folders)
        )

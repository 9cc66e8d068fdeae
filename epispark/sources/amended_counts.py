"""Incrementally maintained counts over records that later messages can amend."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from epispark.functions.columns import Condition, any_of, present
from epispark.operators.history import (
    current_versions,
    net_count_deltas,
    build_changelog,
)
from epispark.operators.shapes import add_up
from epispark.schemas import WHOLE
from epispark.sources.batch_tables import MergedTable


class IncrementalCounts:
    """Per-group counts over the current version of each record, stored alongside those versions.

    Each batch retracts amended records from their old groups and adds them to their new ones, avoiding a full
    recompute. Both tables are updated from their pre-batch state, so a partially applied batch is safe
    to retry. Records with a null in any ``group_cols`` column are not counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        group_cols: Sequence[str],
        conditions: Mapping[str, Condition],
        max_count_folders: int = 16,
    ):
        self._key = key
        self._by = group_cols
        self._conditions = conditions
        counts_schema = StructType(
            [
                *(schema[name] for name in group_cols),
                *(StructField(name, WHOLE) for name in conditions),
            ]
        )
        self.versions = MergedTable(
            spark, f"{folder}/versions", schema, partial(current_versions, key=key)
        )
        self.counts = MergedTable(
            spark, f"{folder}/counts", counts_schema, self._add_up, max_count_folders
        )

    def apply(self, batch_id: int, messages: DataFrame) -> None:
        """Update both tables with a batch of messages, which may arrive out of order."""
        incoming = self.versions.append(batch_id, current_versions(messages, self._key))
        changelog = build_changelog(
            self.versions.stored_rows(before=batch_id), incoming, self._key
        )
        deltas = net_count_deltas(
            changelog.where(present(*self._by)), self._by, self._conditions
        )
        self.counts.upsert(batch_id, self._without_zeros(deltas))
        self.versions.compact()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return self._without_zeros(add_up(df, self._by))

    def _without_zeros(self, df: DataFrame) -> DataFrame:
        return df.where(any_of(col(name) != 0 for name in self._conditions))

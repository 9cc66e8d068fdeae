"""Detect new rows in a stored feed and split them into batches in arrival order."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from epispark.schemas import CASE_FILE_LINES, INSTANT, Feed
from epispark.sources.batch_tables import BatchTable, MergedTable
from epispark.sources.feeds import read_feed_with_row_key
from epispark.sources.workspace import checkpoint

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3


@dataclass(frozen=True, eq=False)
class Arrivals:
    """Rows with a stable row key (``identity``) and a non-null column that increases in arrival order (``by``)."""

    rows: DataFrame
    identity: Sequence[str] = ("row_no",)
    by: str = "received_at"

    @classmethod
    def of_feed(
        cls, spark: SparkSession, data_dir: str, feed: Feed, fields: Sequence[str] = ()
    ) -> "Arrivals":
        """Read a feed. If ``fields`` is given, select only those columns and the row key."""
        df, key_cols = read_feed_with_row_key(spark, data_dir, feed)
        projected = df.select(*dict.fromkeys([*fields, *key_cols])) if fields else df
        return cls(
            projected, key_cols, "line_id" if feed is CASE_FILE_LINES else "received_at"
        )

    def position(self) -> Column:
        """Return each row's arrival position as an integer."""
        return unix_micros(self.by) if self._timed else col(self.by)

    def between(self, start: int | None, end: int | None = None) -> DataFrame:
        """Return the rows with positions in ``(start, end]``, using filters that allow predicate pushdown."""
        df = (
            self.rows
            if start is None
            else self.rows.where(col(self.by) > self._value(start))
        )
        return df if end is None else df.where(col(self.by) <= self._value(end))

    def batch_ends(self, num_batches: int) -> list[int]:
        """Return the end positions of up to ``num_batches`` equal-width ranges that cover all rows."""
        if num_batches < 1:
            raise ValueError("there must be at least one batch")
        min_pos, max_pos = self.rows.agg(
            F.min(self.position()), F.max(self.position())
        ).first()
        if min_pos is None:
            return []
        return sorted(
            {
                min_pos + (max_pos - min_pos) * i // num_batches
                for i in range(1, num_batches + 1)
            }
        )

    def without(self, processed: DataFrame) -> "Arrivals":
        """Return the rows not yet ``processed``, regardless of their arrival position.

        New rows are usually all above the high-water mark, which a checksum verifies without shuffling the rows.
        """
        checksum_aggs = (count("*"), bit_xor(xxhash64(*self.identity)))
        high_water_mark, *expected_checksum = processed.agg(
            F.max(self.position()), *checksum_aggs
        ).first()
        if high_water_mark is None:
            return self
        if (
            list(self.between(None, high_water_mark).agg(*checksum_aggs).first())
            == expected_checksum
        ):
            return replace(self, rows=self.between(high_water_mark))
        log.warning(
            "the feed has changed before its last known row; what is new there is taken out of order"
        )
        return replace(
            self,
            rows=checkpoint(
                self.rows.join(processed, list(self.identity), "left_anti")
            ),
        )

    def pending(
        self, folder: str, tables: Sequence[BatchTable], num_batches: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the ID and rows of each batch not yet committed to ``tables``, which must ignore duplicate rows.

        Rows are recorded as processed in ``folder`` when the caller requests the next batch. An interrupted batch
        that reached only the first table is yielded first, with no rows, to be completed from that table's data.
        """
        tracking_cols = list(dict.fromkeys([*self.identity, self.by]))
        processed = MergedTable(
            self.rows.sparkSession,
            f"{folder}/taken",
            self.rows.select(tracking_cols).schema,
        )
        next_batch_ids = {table.next_batch() for table in tables}
        if len(next_batch_ids) > 1:
            yield max(next_batch_ids) - 1, self.rows.limit(0)
        unprocessed = self.without(processed.read())
        start = None
        for batch_id, end in enumerate(
            unprocessed.batch_ends(num_batches), max(next_batch_ids)
        ):
            yield batch_id, unprocessed.between(start, end)
            processed.upsert(batch_id, unprocessed.between(start, end))
            start = end

    @property
    def _timed(self) -> bool:
        return self.rows.schema[self.by].dataType == INSTANT

    def _value(self, position: int) -> Column:
        return timestamp_micros(lit(position)) if self._timed else lit(position)

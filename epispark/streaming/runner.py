"""Run a streaming consumer on landing folders, or replay stored tables through it."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from epispark.functions.columns import first_match
from epispark.session import (
    SHUFFLE_PARTITIONS,
    map_concurrently,
    session_settings,
    shuffle_parallelism,
)
from epispark.sources import filesystem
from epispark.sources.arrivals import Arrivals

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_DELIVERY = "delivery"

# A query copies the session config on startup, so queries must not be started concurrently.
_query_start_lock = threading.Lock()


class Consumer(ABC):
    """Base class for consumers that maintain a result from one or more streams, storing all files in ``folder``."""

    # Set by consumers whose state does not grow with the feed, to avoid opening one state store per core.
    STATE_PARTITIONS: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, **streams: DataFrame) -> Sequence[DataStreamWriter]:
        """Return the writers for the streaming queries to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's new or updated rows and its batch ID."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return writer.foreachBatch(handler)


def parquet_stream_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends every row exactly once to a Parquet table."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def start(
    consumer: Consumer, streams: Mapping[str, DataFrame], **trigger: Any
) -> list[StreamingQuery]:
    """Start a consumer's queries, forwarding ``trigger`` to ``DataStreamWriter.trigger``.

    Uses the RocksDB state store unless the session configures another, so state does not have to fit in memory.
    """
    spark = consumer.spark
    writers = consumer.writers(**streams)
    with _query_start_lock:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STREAM_SETTINGS.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(
            consumer.STATE_PARTITIONS or shuffle_parallelism(spark)
        )
        with session_settings(spark, settings):
            return [
                (writer.trigger(**trigger) if trigger else writer).start()
                for writer in writers
            ]


def process_available(consumer: Consumer, streams: Mapping[str, DataFrame]) -> None:
    """Process all available data, then stop the queries."""
    queries = start(consumer, streams, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(consumer: Consumer, n_batches: int, **feeds: Arrivals) -> DataFrame:
    """Replay stored feeds through a consumer in arrival order and return its result.

    Each feed is split into ``n_batches`` batches, and each batch is moved to the landing folder only after the
    previous one is processed. Rerunning on the same folder resumes with the rows that have not landed yet.
    """
    spark = consumer.spark
    landing_paths = {name: f"{consumer.folder}/_landing/{name}" for name in feeds}
    with filesystem.temporary_subfolder(
        spark, consumer.folder, "_staging"
    ) as staging_folder:

        def stage_feed(name: str) -> list[str]:
            filesystem.make_folder(spark, landing_paths[name])
            feed = feeds[name]
            n_landed = len(filesystem.list_names(spark, landing_paths[name]))
            if n_landed:
                feed = feed.without(
                    spark.read.schema(feed.rows.schema).parquet(landing_paths[name])
                )
            return _stage_batches(feed, n_landed, n_batches, f"{staging_folder}/{name}")

        staged_batches = map_concurrently(spark, stage_feed, feeds)
        streams = {
            name: read_parquet_stream(spark, landing_paths[name], feed.rows.schema)
            for name, feed in feeds.items()
        }
        for next_batches in list(zip_longest(*staged_batches)) or [()]:
            for name, batch in zip(feeds, next_batches):
                if batch is not None:
                    log.info("delivering %s %s", name, batch)
                    filesystem.move(
                        spark,
                        f"{staging_folder}/{name}/{batch}",
                        f"{landing_paths[name]}/{batch}",
                    )
            process_available(consumer, streams)
    return consumer.result()


def _stage_batches(
    feed: Arrivals, start_index: int, n_batches: int, folder: str
) -> list[str]:
    """Write the feed as numbered batch partitions in one pass and return their folder names in order."""
    bounds = feed.batch_ends(n_batches)
    if not bounds:
        return []
    batch_label = first_match(
        {
            f"{start_index:06d}-{i:06d}": feed.position() <= end
            for i, end in enumerate(bounds)
        }
    )
    feed.rows.withColumn(_DELIVERY, batch_label).write.partitionBy(_DELIVERY).parquet(
        folder
    )
    return [
        name
        for name in filesystem.list_names(feed.rows.sparkSession, folder)
        if name.startswith(_DELIVERY)
    ]

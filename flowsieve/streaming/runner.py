"""Streaming query setup: checkpoints, triggers, the state store and named micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.session import cached
from flowsieve.sources.files import Folder

TRIGGER_SECONDS = 10

# Unbounded state outgrows the heap, so keep it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def get_stream_id(batch_name: str) -> str:
    """Extract the stream id prefix from a micro-batch name."""
    return batch_name.partition("-")[0]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and state TTL for a streaming query."""

    checkpoint: str
    trigger_seconds: float | None = TRIGGER_SECONDS
    """Trigger interval. None processes all available data and then stops."""
    forget_after: timedelta | None = None
    """State TTL for deduplication and joins, measured from when a row is read. None retains state
    indefinitely, which is exact but lets it grow without bound. No row is dropped as late."""

    @classmethod
    def until_caught_up(cls, checkpoint: str) -> StreamConfig:
        return cls(checkpoint, trigger_seconds=None)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        # A query copies the session config at startup, so the defaults can be unset afterwards.
        missing_configs = [
            name for name in _STATE_DEFAULTS if spark.conf.get(name, None) is None
        ]
        for name in missing_configs:
            spark.conf.set(name, _STATE_DEFAULTS[name])
        try:
            return writer.option("checkpointLocation", self.checkpoint).start()
        finally:
            for name in missing_configs:
                spark.conf.unset(name)

    def for_every_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass every micro-batch and its name to ``handler``, which must consume the entire batch.

        Batch names are stable across replays and unique across checkpoints, even though every
        stream's batch ids start at 0.
        """
        spark = stream.sparkSession
        stream_id = Folder(spark, self.checkpoint).remember(
            "stream_id", lambda: uuid.uuid4().hex[:12]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{stream_id}-{batch_id:010d}")

        return self.start(
            spark,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Like ``for_every_batch``, but apply ``prepare``, cache the result and skip it if empty."""

        def process_if_nonempty(batch_df: DataFrame, batch_name: str) -> None:
            with cached(prepare(batch_df)) as prepared_df:
                # Counting reads every partition, which stateful operators need in order to commit.
                if prepared_df.count():
                    handler(prepared_df, batch_name)

        return self.for_every_batch(stream, process_if_nonempty, output_mode)

    def with_read_time(self, stream: DataFrame, column_name: str) -> DataFrame:
        """Add a processing-time column with a watermark that expires state after ``forget_after``."""
        timestamped_df = stream.withColumn(column_name, current_timestamp())
        return timestamped_df.withWatermark(
            column_name, f"{self.forget_after.total_seconds()} seconds"
        )

    def drop_copies(self, stream: DataFrame, key: str) -> DataFrame:
        """Deduplicate by key across batches and restarts, keeping the first row."""
        if self.forget_after is None:
            return stream.dropDuplicates([key])
        return (
            self.with_read_time(stream, "_read_at")
            .dropDuplicatesWithinWatermark([key])
            .drop("_read_at")
        )

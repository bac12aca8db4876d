"""Persist streaming query progress events and report on throughput and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    flatten,
    from_json,
    get,
    map_values,
    transform,
    try_divide,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.expressions import array_sum
from flowsieve.functions.times import to_utc_ntz
from flowsieve.operators.ranking import with_running_total
from flowsieve.sources.files import Folder
from flowsieve.streaming.runner import TRIGGER_SECONDS

_PROGRESS = """
    runId string, batchId bigint, timestamp timestamp, numInputRows bigint,
    durationMs map<string, bigint>,
    sources array<struct<endOffset: string, latestOffset: string>>
"""
_KAFKA_OFFSETS = "map<string, map<string, bigint>>"


class ProgressLog:
    """A log of one streaming query's progress events that persists across restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def follow(self, query: StreamingQuery, flush_seconds: int = 30) -> None:
        """Wait for a query to terminate, periodically saving its progress events; Spark keeps only the last 100."""
        last_batch_id, terminated = -1, False
        while not terminated:
            try:
                terminated = query.awaitTermination(flush_seconds)
            finally:
                last_batch_id = self._save_after(query, last_batch_id)

    def _save_after(self, query: StreamingQuery, last_batch_id: int) -> int:
        new_events = [
            event
            for event in query.recentProgress
            if event.batchId > last_batch_id and "addBatch" in event.durationMs
        ]
        if not new_events:
            return last_batch_id
        filename = f"{query.runId}-{new_events[0].batchId:010d}.json"
        self.folder.write_text(filename, "\n".join(event.json for event in new_events))
        return new_events[-1].batchId

    def report(
        self,
        published_counts: DataFrame | None = None,
        target_seconds: float = TRIGGER_SECONDS,
    ) -> DataFrame:
        """Return the input row count, throughput, duration and remaining backlog of each micro-batch.

        Kafka reports its own backlog. For a folder source consumed from the beginning, pass the result
        of ``count_published_messages``; otherwise the backlog is null.
        """
        self.folder.create()
        duration_ms = col("durationMs")["triggerExecution"]
        batches = self.spark.read.json(self.folder.path, _PROGRESS).select(
            col("batchId").alias("batch_id"),
            col("runId").alias("run_id"),
            to_utc_ntz(col("timestamp")).alias("started_at"),
            (unix_millis("timestamp") + duration_ms).alias("at_millis"),
            col("numInputRows").alias("input_rows"),
            (duration_ms / 1000).alias("duration_seconds"),
            (_sum_offsets("latestOffset") - _sum_offsets("endOffset")).alias(
                "backlog_rows"
            ),
        )
        if published_counts is not None:
            batches = _with_backlog(batches.drop("backlog_rows"), published_counts)
        return batches.select(
            "batch_id",
            "run_id",
            "started_at",
            "input_rows",
            "duration_seconds",
            try_divide("input_rows", "duration_seconds").alias("rows_per_second"),
            "backlog_rows",
            (col("duration_seconds") <= target_seconds).alias("keeps_pace"),
        )


def count_published_messages(messages: DataFrame) -> DataFrame:
    """Count the messages in a file scan by ``published_at``, the modification time of their file."""
    published_at = col("_metadata.file_modification_time").alias("published_at")
    return messages.groupBy(published_at).agg(count("*").alias("messages"))


def _sum_offsets(offset_field: str) -> Column:
    partition_offsets = map_values(
        from_json(get("sources", 0)[offset_field], _KAFKA_OFFSETS)
    )
    return array_sum(flatten(transform(partition_offsets, map_values)), "bigint")


def _with_backlog(batches: DataFrame, published_counts: DataFrame) -> DataFrame:
    """Add the backlog at the end of each batch, as a running total of published minus consumed messages."""
    publish_events = published_counts.select(
        unix_millis("published_at").alias("at_millis"), "messages"
    )
    events = batches.unionByName(publish_events, allowMissingColumns=True)
    backlog_delta = coalesce("messages", -col("input_rows"))
    day = expr("at_millis div 86400000")
    timeline = with_running_total(
        events, "backlog_rows", backlog_delta, ["at_millis", "batch_id"], slices=day
    )
    return timeline.filter(col("batch_id").isNotNull())

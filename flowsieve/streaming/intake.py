"""Streaming jobs that copy the topic to a Parquet folder, exactly once per message."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from flowsieve.operators.messages import decode
from flowsieve.schemas import MESSAGE, MESSAGE_FIELDS
from flowsieve.streaming.runner import StreamConfig

ARCHIVED_MESSAGE = MESSAGE | MESSAGE_FIELDS


def _start_parquet_sink(df: DataFrame, path: str, run: StreamConfig) -> StreamingQuery:
    return run.start(
        df.sparkSession, df.writeStream.format("parquet").option("path", path)
    )


def start_archiver(messages: DataFrame, path: str, run: StreamConfig) -> StreamingQuery:
    """Archive every message with its decoded fields, preserving it beyond the topic's retention period."""
    return _start_parquet_sink(decode(messages).select(*ARCHIVED_MESSAGE), path, run)


def _deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch, without a shuffle.

    Spark's streaming deduplication shuffles every row to its key's state partition. This step
    acts as a partial aggregation, so a heavily duplicated key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def start_retry_filter(
    messages: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Deduplicate messages by key and value to drop publisher retries.

    The state store holds a SHA-256 digest per pair rather than the payload. Use ``stream_parquet``
    to read the output folder as the classifier's input stream.
    """
    key_value_json = to_json(struct("msg_key", "msg_value"))
    hashed_df = messages.select(
        *MESSAGE, unhex(sha2(key_value_json, 256)).alias("digest")
    )
    return _start_parquet_sink(
        run.drop_copies(
            _deduplicate_within_partitions(hashed_df, "digest"), "digest"
        ).drop("digest"),
        path,
        run,
    )

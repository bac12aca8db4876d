"""Topics for publishing and consuming flow messages, backed by Kafka or by a folder."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    map_entries,
    spark_partition_id,
)

from flowsieve.functions.expressions import row_index_in_partition
from flowsieve.functions.times import to_utc_ntz, wall_clock_timestamp
from flowsieve.schemas import MESSAGE, MESSAGE_ID, Schema, to_ddl
from flowsieve.sources.files import Folder
from flowsieve.sources.parquet import read_parquet, stream_parquet

# Caps the micro-batch size when processing a backlog. Messages are delayed, never dropped.
MESSAGES_PER_CORE_AND_TRIGGER = 100_000


class Topic(Protocol):
    """A log of keyed messages, read with the ``schemas.MESSAGE`` schema."""

    def publish(self, messages: DataFrame) -> int:
        """Publish rows of ``msg_key``, ``msg_value`` and ``msg_headers``, and return the message count."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Return the message stream for the consumer with this checkpoint location.

        With ``from_latest``, messages published before the consumer's first start are skipped.
        """


class FolderFeed:
    """A folder that stores each write in a numbered ``delivery`` partition and can be read as a stream."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = {**schema, "delivery": "bigint"}

    def _next_delivery(self) -> int:
        delivery_ids = (
            int(name.removeprefix("delivery=")) for name in self.folder.names()
        )
        return max(delivery_ids, default=-1) + 1

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.folder / f"delivery={self._next_delivery()}")

    def read(self) -> DataFrame:
        self.folder.create()
        return read_parquet(self.spark, self.folder.path, self._schema).drop("delivery")

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        self.folder.create()
        first_delivery = Folder(self.spark, checkpoint).remember(
            "first_delivery", lambda: self._next_delivery() if from_latest else 0
        )
        df = stream_parquet(self.spark, self.folder.path, self._schema)
        return df.filter(col("delivery") >= first_delivery).drop("delivery")


class FolderTopic(FolderFeed):
    """A Parquet-backed topic for deployments without a broker. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, MESSAGE | {"msg_headers": "map<string,string>"})

    def publish(self, messages: DataFrame) -> int:
        """Publish messages. Each task appends to its own topic partition, so a hot key needs no shuffle."""
        end_offsets = from_json(lit(json.dumps(self._end_offsets())), "array<bigint>")
        observation = Observation()
        self.deliver(
            messages.withColumn("msg_partition", spark_partition_id())
            .withColumn(
                "msg_offset",
                coalesce(get(end_offsets, "msg_partition"), lit(0))
                + row_index_in_partition(),
            )
            .withColumn("msg_time", wall_clock_timestamp())
            .select(*MESSAGE, "msg_headers")
            .observe(observation, count("*").alias("messages"))
        )
        self._end_offsets()
        return observation.get["messages"]

    def _end_offsets(self) -> list[int]:
        """Return the next offset of each partition. Offsets are persisted so each delivery is scanned only once."""
        offset_log = Folder(self.spark, self.folder / "_offsets")
        num_deliveries = self._next_delivery()
        num_scanned, end_offsets = offset_log.latest_version()[1] or (0, [])
        if num_scanned < num_deliveries:
            paths = (
                self.folder / f"delivery={delivery_id}"
                for delivery_id in range(num_scanned, num_deliveries)
            )
            new_messages = self.spark.read.schema(to_ddl(MESSAGE_ID)).parquet(*paths)
            # Safe to collect: one row per partition, bounded by the largest task count of any publisher.
            for partition, max_offset in (
                new_messages.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
            ):
                end_offsets += [0] * (partition + 1 - len(end_offsets))
                end_offsets[partition] = max(end_offsets[partition], max_offset + 1)
            offset_log.publish_next_version([num_deliveries, end_offsets])
        return end_offsets


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package; ``options`` are passed to its reader and writer."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, from_latest: bool = False) -> dict[str, str]:
        """Return the source options. Offsets that expire unread do not fail the query; ``offset_gaps`` reports them."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream_options(self, from_latest: bool = False) -> dict[str, str]:
        batch_size = (
            MESSAGES_PER_CORE_AND_TRIGGER * self.spark.sparkContext.defaultParallelism
        )
        return {
            "maxOffsetsPerTrigger": str(batch_size),
            **self.reader_options(from_latest),
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> int:
        observation = Observation()
        records = to_kafka_records(messages).observe(
            observation, count("*").alias("messages")
        )
        records.write.format("kafka").options(**self.writer_options()).save()
        return observation.get["messages"]

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **self.stream_options(from_latest)
            )
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``schemas.MESSAGE`` schema."""
    return records.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        map_entries(col("msg_headers").cast("map<string,binary>")).alias("headers"),
    )

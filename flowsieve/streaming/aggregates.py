"""Streaming aggregations.

None uses a watermark, so late flows are always counted. Each micro-batch upserts the full totals
of only the groups it changed, so replaying a batch is idempotent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from flowsieve.operators.bursts import (
    BURST_GAP,
    BURST_KEY,
    aggregate_burst_buckets,
    sessionize_buckets,
)
from flowsieve.operators.rollup import hourly_totals, filter_valid_keys
from flowsieve.sources.reporting import RollupTable
from flowsieve.sources.tables import KeyedTable
from flowsieve.streaming.runner import StreamConfig

_HARMFUL_SHARE_SCHEMA = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "flows": "bigint",
    "harmful_flows": "bigint",
    "harmful_share": "double",
}
_BURST_BUCKET_SCHEMA = {
    "threat_label": "string",
    "proto": "string",
    "cell": "bigint",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "flows": "bigint",
    "high_flows": "bigint",
    "total_bytes": "double",
}


def _start_upsert_stream(
    totals: DataFrame, table: KeyedTable | RollupTable, run: StreamConfig
) -> StreamingQuery:
    table.create()
    return run.for_each_batch(
        totals, lambda batch_df, _: table.upsert(batch_df), "update"
    )


def _deduplicate_arrivals(
    arrivals: DataFrame, run: StreamConfig, *columns: str
) -> DataFrame:
    return run.drop_copies(
        arrivals.select("arrival_no", "ingestion_time", *columns), "arrival_no"
    )


def start_hourly_rollup(
    arrivals: DataFrame, table: RollupTable, run: StreamConfig
) -> StreamingQuery:
    """Upsert hourly totals from an arrival stream into a reporting table, instead of the scheduled rollup."""
    flows = _deduplicate_arrivals(
        arrivals, run, "proto", "threat_label", "sbytes", "dbytes", "dur"
    )
    return _start_upsert_stream(filter_valid_keys(hourly_totals(flows)), table, run)


class HarmfulShare:
    """The fraction of harmful flows in sliding windows over ingestion time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        duration: str = "10 minutes",
        step: str = "1 minute",
    ) -> None:
        self.table = KeyedTable(spark, path, _HARMFUL_SHARE_SCHEMA, ["window_start"])
        self.length, self.step = duration, step

    def start(self, arrivals: DataFrame, run: StreamConfig) -> StreamingQuery:
        shares = (
            _deduplicate_arrivals(arrivals, run, "is_harmful")
            .groupBy(window("ingestion_time", self.length, self.step))
            .agg(
                count("*").alias("flows"), count_if("is_harmful").alias("harmful_flows")
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "flows",
                "harmful_flows",
                "harmful_flows / flows AS harmful_share",
            )
        )
        return _start_upsert_stream(shares, self.table, run)

    def read(self) -> DataFrame:
        return self.table.read()


class AttackBursts:
    """Harmful flows sessionized into bursts, with one incident per burst.

    The stream upserts aggregates per time bucket and ``read`` sessionizes them, so a late flow can
    merge two bursts without requiring retractions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = BURST_GAP
    ) -> None:
        self.table = KeyedTable(spark, path, _BURST_BUCKET_SCHEMA, [*BURST_KEY, "cell"])
        self.gap = gap

    def start(self, harmful_flows: DataFrame, run: StreamConfig) -> StreamingQuery:
        return _start_upsert_stream(
            aggregate_burst_buckets(harmful_flows, self.gap), self.table, run
        )

    def read(self) -> DataFrame:
        return sessionize_buckets(self.table.read(), self.gap)

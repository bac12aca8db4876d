"""Sessionize harmful flows into bursts by threat label and protocol.

A session window would sort all flows of the most common threat in one task. Instead, flows are
pre-aggregated into time buckets as wide as the session gap. Flows in one bucket always belong to
the same burst, so only buckets need sessionizing, and their count grows with the time range
rather than the traffic volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from flowsieve.functions.flows import sum_bytes
from flowsieve.functions.times import interval, time_bucket

BURST_GAP = timedelta(minutes=5)
BURST_KEY = ("threat_label", "proto")


def aggregate_burst_buckets(
    harmful_flows: DataFrame, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Aggregate a batch or stream of harmful flows by threat, protocol and time bucket."""
    return harmful_flows.groupBy(
        *BURST_KEY, time_bucket(col("ingestion_time"), gap).alias("cell")
    ).agg(
        F.min("ingestion_time").alias("first_time"),
        F.max("ingestion_time").alias("last_time"),
        count("*").alias("flows"),
        count_if(col("severity") == "HIGH").alias("high_flows"),
        sum_bytes("sbytes", "dbytes").alias("total_bytes"),
    )


def sessionize_buckets(buckets: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge consecutive buckets into bursts when their closest flows are at most ``gap`` apart."""
    window = Window.partitionBy(*BURST_KEY).orderBy("cell")
    exceeds_gap = col("first_time") > lag("last_time").over(window) + interval(gap)
    return (
        buckets.withColumn("after_pause", exceeds_gap)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy(*BURST_KEY, "burst")
        .agg(
            F.min("first_time").alias("burst_start"),
            F.max("last_time").alias("burst_end"),
            *(
                F.sum(name).alias(name)
                for name in ("flows", "high_flows", "total_bytes")
            ),
        )
        .drop("burst")
    )

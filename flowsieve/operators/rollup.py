"""Hourly traffic rollups and the threat summary derived from them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    greatest,
    least,
    length,
    lit,
    row_number,
    when,
)

from flowsieve.functions.flows import sum_bytes
from flowsieve.functions.times import hour_start, timestamp_literal
from flowsieve.schemas import ROLLUP_KEY, ROLLUP_TEXT_LENGTH

SUMMARY_WINDOW = timedelta(hours=24)


def _rollup_key() -> list[Column]:
    return [
        hour_start("ingestion_time").alias("rollup_hour"),
        col("proto").alias("protocol"),
        col("threat_label"),
    ]


def hourly_totals(flows: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of flows by hour, protocol and threat label."""
    return flows.groupBy(*_rollup_key()).agg(
        count("*").alias("total_events"),
        sum_bytes("sbytes").alias("total_bytes_sent"),
        sum_bytes("dbytes").alias("total_bytes_recv"),
        avg("dur").alias("avg_duration"),
    )


def key_violation_reason() -> Column:
    """Return the reason a rollup key violates the reporting table's constraints, or null if it is valid."""
    max_length = greatest(length("protocol"), length("threat_label"))
    return (
        when(col("protocol").isNull(), "null_protocol")
        .when(max_length > ROLLUP_TEXT_LENGTH, "too_long")
        .when(col("rollup_hour").isNull() | col("threat_label").isNull(), "null_key")
    )


def filter_valid_keys(totals: DataFrame) -> DataFrame:
    """Keep the rows whose keys satisfy the reporting table's constraints."""
    return totals.filter(key_violation_reason().isNull())


def find_key_violations(normal_df: DataFrame, harmful_df: DataFrame) -> DataFrame:
    """Find rollup keys that violate the reporting table's constraints or occur in both stores."""
    keys_df = normal_df.select(*_rollup_key(), lit(True).alias("is_normal")).union(
        harmful_df.select(*_rollup_key(), lit(False))
    )
    conflict_reason = when(
        least("normal_events", "harmful_events") > 0, "in_both_stores"
    )
    return (
        keys_df.groupBy(*ROLLUP_KEY)
        .agg(
            count_if("is_normal").alias("normal_events"),
            count_if(~col("is_normal")).alias("harmful_events"),
        )
        .withColumn("problem", coalesce(key_violation_reason(), conflict_reason))
        .filter(col("problem").isNotNull())
        .select(*ROLLUP_KEY, "problem", "normal_events", "harmful_events")
    )


def threat_summary(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Rank threat labels by event count over rollup hours at or after ``as_of`` minus 24 hours.

    The unpartitioned window processes only one row per model class.
    """
    rank_window = Window.orderBy(desc("events"), "threat_label")
    return (
        totals.filter(col("rollup_hour") >= timestamp_literal(as_of - SUMMARY_WINDOW))
        .groupBy("threat_label")
        .agg(F.sum("total_events").alias("events"))
        .withColumn("position", row_number().over(rank_window))
        .withColumn(
            "summary_line", format_string("  %s: %d events", "threat_label", "events")
        )
    )

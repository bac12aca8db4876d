"""Datasets for the normal-traffic and threat dashboards.

Flows are aggregated first, so windows run over hourly rows and their size is bounded by the time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from flowsieve.functions.flows import sum_bytes
from flowsieve.functions.times import at_hour, hour_start, time_bucket
from flowsieve.functions.verdicts import NORMAL
from flowsieve.operators.ranking import top_per_group
from flowsieve.operators.rollup import hourly_totals, filter_valid_keys

HOURS_PER_DAY = 24


def _count_severity(severity: str) -> Column:
    return count_if(col("severity") == severity)


def daily_overview(flows: DataFrame) -> DataFrame:
    """Summarize normal traffic per day and protocol: volume, share of daily events and peak hour."""
    hourly = filter_valid_keys(
        hourly_totals(flows.filter(col("threat_label") == NORMAL))
    )
    events = F.sum("total_events")
    peak_hour_order = struct(-col("total_events"), "rollup_hour")
    return (
        hourly.withColumn("traffic_day", col("rollup_hour").cast("date"))
        .groupBy("traffic_day", "protocol")
        .agg(
            events.alias("events"),
            F.sum("total_bytes_sent").alias("bytes_sent"),
            F.sum("total_bytes_recv").alias("bytes_recv"),
            (F.sum(col("avg_duration") * col("total_events")) / events).alias(
                "avg_duration"
            ),
            (events / F.sum(events).over(Window.partitionBy("traffic_day"))).alias(
                "event_share"
            ),
            min_by("rollup_hour", peak_hour_order).alias("peak_hour"),
            F.max("total_events").alias("peak_events"),
        )
    )


def hourly_severities(harmful_flows: DataFrame) -> DataFrame:
    """Count harmful flows per hour and severity, zero-filling all 24 hours of each day with data."""
    counts = harmful_flows.groupBy(
        hour_start("ingestion_time").alias("hour_start")
    ).agg(
        _count_severity("LOW").alias("low_count"),
        _count_severity("MEDIUM").alias("medium_count"),
        _count_severity("HIGH").alias("high_count"),
        count("*").alias("total_count"),
    )
    # Explode each row to 24 hours, with zeros for all but its own, to fill gaps without a second scan.
    hour = col("hour")
    filled_counts = (
        F.sum(when(hour == F.hour("hour_start"), col(name)).otherwise(0)).alias(name)
        for name in counts.columns[1:]
    )
    return (
        counts.withColumn("hour", explode(lit(list(range(HOURS_PER_DAY)))))
        .groupBy(at_hour(col("hour_start").cast("date"), hour).alias("hour_start"))
        .agg(*filled_counts)
        .withColumn(
            "running_total", F.sum("total_count").over(Window.orderBy("hour_start"))
        )
    )


def drilldown(flows: DataFrame) -> DataFrame:
    """Aggregate flows over a cube of threat label, protocol and service.

    The ``by_*`` flags identify the grouping set, distinguishing null dimension values from subtotals.
    """
    dimensions = {
        "by_label": "threat_label",
        "by_proto": "proto",
        "by_service": "service",
    }
    measures = {
        "events": count("*"),
        "total_bytes": sum_bytes("sbytes", "dbytes"),
        "high_events": _count_severity("HIGH"),
    }
    pre_aggregated = flows.groupBy(*dimensions.values()).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        pre_aggregated.cube(*dimensions.values())
        .agg(
            *(
                (grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(*dimensions, *dimensions.values(), *measures)
    )


def top_services(harmful_flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each threat's top protocol and service pairs by flow count, with their share of its flows."""
    pair_counts = harmful_flows.groupBy("threat_label", "proto", "service").agg(
        count("*").alias("flows")
    )
    label_totals = pair_counts.groupBy("threat_label").agg(
        F.sum("flows").alias("label_flows")
    )
    return (
        top_per_group(
            pair_counts, ["threat_label"], [desc("flows"), "proto", "service"], top_n
        )
        .join(label_totals, "threat_label")
        .selectExpr(
            "threat_label",
            "position",
            "proto",
            "service",
            "flows",
            "flows / label_flows AS label_share",
        )
    )


def largest_flows(harmful_flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top harmful flows by total bytes for each day and severity."""
    group_cols = ["traffic_day", "severity"]
    detail_cols = [
        "log_id",
        "ingestion_time",
        "threat_label",
        "proto",
        "service",
        "total_bytes",
    ]
    enriched = harmful_flows.selectExpr(
        "*", "date(ingestion_time) AS traffic_day", "sbytes + dbytes AS total_bytes"
    )
    top_flows = top_per_group(
        enriched, group_cols, [desc("total_bytes"), "log_id"], top_n
    )
    return top_flows.select(*group_cols, "position", *detail_cols)


def detect_spikes(
    harmful_flows: DataFrame, min_events: int = 3, factor: float = 4
) -> DataFrame:
    """Return the hours in which a threat's event count exceeded ``factor`` times its prior 24-hour mean.

    The first 24 hours of data are excluded because their lookback window is incomplete.
    """
    lookback_window = (
        Window.partitionBy("threat_label")
        .orderBy("hour_no")
        .rangeBetween(-HOURS_PER_DAY, -1)
    )
    events = col("events")
    prior_events = col("prior_events")
    return (
        harmful_flows.groupBy(
            "threat_label", hour_start("ingestion_time").alias("hour_start")
        )
        .agg(count("*").alias("events"))
        .withColumn("hour_no", time_bucket(col("hour_start"), timedelta(hours=1)))
        .withColumn("first_hour_no", F.min("hour_no").over(Window.partitionBy()))
        .withColumn(
            "prior_events", coalesce(F.sum(events).over(lookback_window), lit(0))
        )
        .filter(col("hour_no") >= col("first_hour_no") + HOURS_PER_DAY)
        .filter(
            (events >= min_events) & (HOURS_PER_DAY * events > factor * prior_events)
        )
        .select(
            "threat_label",
            "hour_start",
            events,
            prior_events,
            try_divide(HOURS_PER_DAY * events, prior_events).alias("spike_ratio"),
        )
    )

"""Audits of the alert delivery log against the harmful store.

Publishers reuse log ids, so attempts can be heavily skewed toward one id. These operators
avoid shuffling all attempts for an id into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from flowsieve.functions.alerts import is_delivered
from flowsieve.functions.times import hour_start, seconds_between
from flowsieve.functions.verdicts import ALERT_SEVERITY
from flowsieve.operators.joins import join_skewed
from flowsieve.operators.quantiles import exact_percentiles
from flowsieve.operators.ranking import with_running_total
from flowsieve.session import checkpoint

_ATTEMPT_ORDER = ("attempted_at", "attempt_id")


def with_delivery_time(documents: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``delivered_at``: the first delivery at or after each document's ingestion, or null.

    Earlier deliveries are ignored because they belong to a flow that the document has overwritten.
    """
    deliveries = attempts.filter(is_delivered()).select("log_id", "attempted_at")
    ingestion_times = documents.select("log_id", "ingestion_time")
    first_deliveries = (
        join_skewed(
            deliveries.distinct(),
            ingestion_times,
            "log_id",
            spread_by=col("attempted_at"),
        )
        .filter(col("attempted_at") >= col("ingestion_time"))
        .groupBy("log_id")
        .agg(F.min("attempted_at").alias("delivered_at"))
    )
    return documents.join(first_deliveries, "log_id", "left")


def find_undelivered(
    harmful_flows: DataFrame, attempts: DataFrame, severity: str = ALERT_SEVERITY
) -> DataFrame:
    """Return documents of the given severity whose log id was never delivered, with the latest error."""
    history = attempts.groupBy("log_id").agg(
        bool_or(is_delivered()).alias("delivered"),
        count_distinct("attempt_id").alias("failed_attempts"),
        F.max(struct(*_ATTEMPT_ORDER, "error_text")).alias("last"),
    )
    return (
        harmful_flows.filter(col("severity") == severity)
        .join(history, "log_id", "left")
        .filter("delivered IS NOT TRUE")
        .selectExpr(
            "log_id",
            "ingestion_time",
            "threat_label",
            "alerted",
            "coalesce(failed_attempts, 0) AS failed_attempts",
            "last.attempted_at AS last_attempt_at",
            "last.error_text AS last_error",
        )
    )


def delivery_history(attempts: DataFrame) -> DataFrame:
    """Summarize each log id's attempts: deliveries, failures and the longest run of failures."""
    distinct_attempts = attempts.select("log_id", *_ATTEMPT_ORDER, "outcome").distinct()
    # Gaps and islands: consecutive failures share the same running count of deliveries.
    runs = (
        with_running_total(
            distinct_attempts,
            "run",
            is_delivered().cast("int"),
            _ATTEMPT_ORDER,
            ["log_id"],
        )
        .groupBy("log_id", "run")
        .agg(
            count_if(~is_delivered()).alias("failures"),
            F.min(when(is_delivered(), col("attempted_at"))).alias("delivered_at"),
            F.max(struct(*_ATTEMPT_ORDER, "outcome")).alias("last"),
        )
    )
    return runs.groupBy("log_id").agg(
        F.max("run").alias("deliveries"),
        F.sum("failures").alias("failures"),
        F.max("failures").alias("longest_failure_run"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("last")["outcome"].alias("last_outcome"),
        (F.max("run") > 1).alias("alerted_twice"),
    )


def failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failed attempts and affected log ids per day and cause.

    The cause is the first line of the error text, since the rest may be an attempt-specific trace.
    Each group includes the full text of its latest error.
    """
    cause = substring_index("error_text", "\n", 1).alias("cause")
    failures = attempts.filter(~is_delivered()).distinct()
    return failures.groupBy(
        col("attempted_at").cast("date").alias("attempt_day"), cause
    ).agg(
        count("*").alias("failed_attempts"),
        count_distinct("log_id").alias("log_ids"),
        F.min("attempted_at").alias("first_seen"),
        F.max("attempted_at").alias("last_seen"),
        max_by("error_text", struct(*_ATTEMPT_ORDER)).alias("last_error"),
    )


def daily_latency(
    harmful_flows: DataFrame, attempts: DataFrame, severity: str = ALERT_SEVERITY
) -> DataFrame:
    """Compute ingestion-to-delivery latency in seconds per day and threat for the given severity."""
    group_cols = ["alert_day", "threat_label"]
    latencies = checkpoint(
        with_delivery_time(
            harmful_flows.filter(col("severity") == severity), attempts
        ).select(
            col("ingestion_time").cast("date").alias("alert_day"),
            "threat_label",
            seconds_between(col("ingestion_time"), col("delivered_at")).alias("wait"),
        )
    )
    totals = latencies.groupBy(*group_cols).agg(
        count("*").alias("high_flows"),
        count("wait").alias("delivered"),
        F.max("wait").alias("max_wait_seconds"),
    )
    return totals.join(
        exact_percentiles(latencies, group_cols, "wait", [50, 95]), group_cols, "left"
    ).selectExpr(
        *group_cols,
        "high_flows",
        "delivered",
        "percentiles[0] AS median_wait_seconds",
        "percentiles[1] AS p95_wait_seconds",
        "max_wait_seconds",
    )


def hourly_backlog(
    harmful_flows: DataFrame, attempts: DataFrame, severity: str = ALERT_SEVERITY
) -> DataFrame:
    """Count the alerts opened and closed per hour, and the backlog at the end of each hour.

    The unpartitioned window for the running total processes only one row per hour.
    """
    alert_events = array(
        struct(
            hour_start("ingestion_time").alias("hour_start"), lit(True).alias("opens")
        ),
        struct(
            hour_start("delivered_at").alias("hour_start"), lit(False).alias("opens")
        ),
    )
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("hour_start"))
    return (
        with_delivery_time(harmful_flows.filter(col("severity") == severity), attempts)
        .select(inline(alert_events))
        .filter(col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
        .withColumn("backlog", backlog)
    )

"""Queries that run the alert service and audit its delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs.alerting import AlertService, mark_delivered
from flowsieve.operators import deliveries
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import create_deployment_with_stores
from flowsieve.sources.inputs import read_table

_DELIVERED_CTE = f"""
    documents AS (
        SELECT *, (SELECT min(attempted_at) FROM alert_attempts a
                   WHERE a.log_id = h.log_id AND attempted_at >= ingestion_time AND {sql.IS_DELIVERY})
                  AS delivered_at
        FROM harmful_logs h)
"""


def _read_documents_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "harmful_logs"), read_table(
        spark, data_dir, "alert_attempts"
    )


def alert_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one alert polling cycle and return the outbox: messages for the 50 oldest pending flows."""
    deployment = create_deployment_with_stores(spark, data_dir)
    AlertService(deployment.harmful, deployment.outbox).poll()
    return deployment.outbox.read().selectExpr(
        "log_id", "int(position)", "ingestion_time", "subject", "body", "delivery"
    )


ALERT_POLL_SQL = f"""
    WITH {sql.PENDING_CTE}
    SELECT log_id, position::INT AS position, ingestion_time, {sql.SUBJECT} AS subject,
           concat_ws(chr(10), 'THREAT DETECTED', '',
               rpad('log_id:', 15, ' ') || log_id, rpad('threat_label:', 15, ' ') || threat_label,
               rpad('severity:', 15, ' ') || severity, rpad('protocol:', 15, ' ') || proto,
               rpad('service:', 15, ' ') || service, rpad('state:', 15, ' ') || state,
               rpad('attack_cat:', 15, ' ') || attack_cat,
               'ingestion_time:' || strftime(ingestion_time, '%Y-%m-%d %H:%M:%S.%g')) AS body,
           'log' AS delivery
    FROM pending WHERE position <= 50
"""


def mark_delivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery log into the harmful store and return its rows with a ``newly_marked`` flag."""
    store = create_deployment_with_stores(spark, data_dir).harmful
    updates_df = mark_delivered(store, read_table(spark, data_dir, "alert_attempts"))
    return (
        store.read().join(updates_df, "log_id", "left").fillna({"newly_marked": False})
    )


MARK_DELIVERED_ALERTS_SQL = f"""
    WITH {_DELIVERED_CTE}
    SELECT * REPLACE (d.alerted OR delivered_at IS NOT NULL AS alerted),
           NOT d.alerted AND delivered_at IS NOT NULL AS newly_marked
    FROM documents d
"""


def alerts_never_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-severity flows with no successful attempt in the delivery log."""
    return deliveries.find_undelivered(*_read_documents_and_attempts(spark, data_dir))


ALERTS_NEVER_DELIVERED_SQL = f"""
    SELECT log_id, ingestion_time, threat_label, alerted,
           count(DISTINCT attempt_id) AS failed_attempts, max(attempted_at) AS last_attempt_at,
           last(error_text ORDER BY attempted_at, attempt_id) AS last_error
    FROM harmful_logs LEFT JOIN alert_attempts USING (log_id) WHERE severity = 'HIGH'
    GROUP BY ALL HAVING count(*) FILTER ({sql.IS_DELIVERY}) = 0
"""


def alert_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, the longest failure streak and duplicate alerts per log id."""
    return deliveries.delivery_history(read_table(spark, data_dir, "alert_attempts"))


ALERT_DELIVERY_HISTORY_SQL = f"""
    WITH histories AS (
        SELECT log_id, count(*) FILTER ({sql.IS_DELIVERY}) AS deliveries, count(*) AS attempts,
               string_agg(if({sql.IS_DELIVERY}, ',', 'f'), '' ORDER BY attempted_at, attempt_id) AS trail,
               min(attempted_at) FILTER ({sql.IS_DELIVERY}) AS first_delivered_at,
               last(outcome ORDER BY attempted_at, attempt_id) AS last_outcome
        FROM (SELECT DISTINCT * FROM alert_attempts) GROUP BY log_id)
    SELECT log_id, deliveries, attempts - deliveries AS failures,
           length(list_max(string_split(trail, ','))) AS longest_failure_run,
           first_delivered_at, last_outcome, deliveries > 1 AS alerted_twice
    FROM histories
"""


def alert_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed delivery attempts and affected flows by day and cause."""
    return deliveries.failure_causes(read_table(spark, data_dir, "alert_attempts"))


ALERT_FAILURE_CAUSES_SQL = f"""
    SELECT attempted_at::DATE AS attempt_day, string_split(error_text, chr(10))[1] AS cause,
           count(DISTINCT attempt_id) AS failed_attempts, count(DISTINCT log_id) AS log_ids,
           min(attempted_at) AS first_seen, max(attempted_at) AS last_seen,
           last(error_text ORDER BY attempted_at, attempt_id) AS last_error
    FROM alert_attempts WHERE NOT {sql.IS_DELIVERY} GROUP BY attempt_day, cause
"""


def alert_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert delivery latency for high-severity flows by day and threat label."""
    return deliveries.daily_latency(*_read_documents_and_attempts(spark, data_dir))


ALERT_LATENCY_DAILY_SQL = f"""
    WITH {_DELIVERED_CTE}
    SELECT ingestion_time::DATE AS alert_day, threat_label, count(*) AS high_flows,
           count(wait) AS delivered, {sql.percentile("wait", 50)} AS median_wait_seconds,
           {sql.percentile("wait", 95)} AS p95_wait_seconds, max(wait) AS max_wait_seconds
    FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(ingestion_time)) / 1e6 AS wait FROM documents)
    WHERE severity = 'HIGH' GROUP BY alert_day, threat_label
"""


def alert_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of undelivered alerts for high-severity flows."""
    return deliveries.hourly_backlog(*_read_documents_and_attempts(spark, data_dir))


ALERT_BACKLOG_HOURLY_SQL = f"""
    WITH {_DELIVERED_CTE},
    changes AS (
        SELECT unnest([ingestion_time, delivered_at]) AS moment, unnest([1, -1]) AS change
        FROM documents WHERE severity = 'HIGH')
    SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (change = 1) AS opened,
           count(*) FILTER (change = -1) AS closed,
           (sum(sum(change)) OVER (ORDER BY hour_start))::BIGINT AS backlog
    FROM changes WHERE moment IS NOT NULL GROUP BY hour_start
"""

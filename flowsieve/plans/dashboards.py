"""Queries that feed the normal-traffic and threat dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import dashboards, sketches
from flowsieve.plans import common_sql as sql
from flowsieve.sources.inputs import read_stored_flows, read_table


def normal_traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume, event share and peak hour of normal traffic per protocol."""
    return dashboards.daily_overview(read_table(spark, data_dir, "normal_logs"))


NORMAL_TRAFFIC_OVERVIEW_SQL = """
    WITH flows AS (
        SELECT *, date_trunc('hour', ingestion_time) AS hour_start,
               count(*) OVER (PARTITION BY hour_start, proto) AS hour_events
        FROM normal_logs WHERE threat_label = 'Normal' AND length(proto) <= 32)
    SELECT ingestion_time::DATE AS traffic_day, proto AS protocol, count(*) AS events,
           sum(sbytes)::DOUBLE AS bytes_sent, sum(dbytes)::DOUBLE AS bytes_recv,
           avg(dur) AS avg_duration, events / sum(events) OVER (PARTITION BY traffic_day) AS event_share,
           first(hour_start ORDER BY hour_events DESC, hour_start) AS peak_hour,
           max(hour_events) AS peak_events
    FROM flows GROUP BY traffic_day, protocol
"""


def severity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harmful flows per hour and severity, including empty hours, with a running total."""
    return dashboards.hourly_severities(read_table(spark, data_dir, "harmful_logs"))


SEVERITY_TIMELINE_SQL = """
    WITH hours AS (
        SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT ingestion_time::DATE::TIMESTAMP AS midnight FROM harmful_logs))
    SELECT hour_start, count(*) FILTER (severity = 'LOW') AS low_count,
           count(*) FILTER (severity = 'MEDIUM') AS medium_count,
           count(*) FILTER (severity = 'HIGH') AS high_count, count(log_id) AS total_count,
           (sum(total_count) OVER (ORDER BY hour_start))::BIGINT AS running_total
    FROM hours LEFT JOIN harmful_logs ON date_trunc('hour', ingestion_time) = hour_start
    GROUP BY hour_start
"""


def threat_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored flows over a cube of threat label, protocol and service."""
    return dashboards.drilldown(read_stored_flows(spark, data_dir))


THREAT_DRILLDOWN_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT grouping(threat_label) = 0 AS by_label, grouping(proto) = 0 AS by_proto,
           grouping(service) = 0 AS by_service, threat_label, proto, service, count(*) AS events,
           (sum(sbytes) + sum(dbytes))::DOUBLE AS total_bytes,
           count(*) FILTER (severity = 'HIGH') AS high_events
    FROM stored GROUP BY CUBE (threat_label, proto, service) HAVING events > 0
"""


def top_attacked_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (protocol, service) pairs by flow count for each threat label."""
    return dashboards.top_services(read_table(spark, data_dir, "harmful_logs"))


TOP_ATTACKED_SERVICES_SQL = """
    SELECT threat_label,
           (row_number() OVER (PARTITION BY threat_label ORDER BY count(*) DESC, proto, service))::INT
               AS position,
           proto, service, count(*) AS flows,
           flows / sum(flows) OVER (PARTITION BY threat_label) AS label_share
    FROM harmful_logs GROUP BY threat_label, proto, service QUALIFY position <= 5
"""


def largest_harmful_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten harmful flows by total bytes, per day and severity."""
    return dashboards.largest_flows(read_table(spark, data_dir, "harmful_logs"))


LARGEST_HARMFUL_FLOWS_SQL = """
    SELECT ingestion_time::DATE AS traffic_day, severity,
           (row_number() OVER (PARTITION BY traffic_day, severity
                               ORDER BY sbytes + dbytes DESC, log_id))::INT AS position,
           log_id, ingestion_time, threat_label, proto, service, sbytes + dbytes AS total_bytes
    FROM harmful_logs QUALIFY position <= 10
"""


def threat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a threat's event count exceeds four times its average over the prior 24 hours."""
    return dashboards.detect_spikes(read_table(spark, data_dir, "harmful_logs"))


THREAT_SPIKES_SQL = """
    WITH hours AS (
        SELECT threat_label, date_trunc('hour', ingestion_time) AS hour_start, count(*) AS events
        FROM harmful_logs GROUP BY ALL),
    compared AS (
        SELECT *, (SELECT count(*) FROM harmful_logs p
                   WHERE p.threat_label = h.threat_label AND p.ingestion_time < h.hour_start
                     AND p.ingestion_time >= h.hour_start - INTERVAL 24 HOURS) AS prior_events
        FROM hours h WHERE hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOURS)
    SELECT *, 24 * events / nullif(prior_events, 0) AS spike_ratio
    FROM compared WHERE events >= 3 AND 24 * events > 4 * prior_events
"""


def approx_traffic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of flow duration, size and rate per threat label."""
    return sketches.traffic_percentiles(read_stored_flows(spark, data_dir))


def approx_distinct_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts with approximate distinct log ID counts for the day and its trailing week."""
    return sketches.distinct_log_ids(read_stored_flows(spark, data_dir))

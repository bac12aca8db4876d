"""Queries that refresh and validate the hourly rollup table."""

from __future__ import annotations

import dataclasses
import functools
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowsieve.deployment import Deployment
from flowsieve.functions.times import timestamp_isin
from flowsieve.jobs import reporting, routing
from flowsieve.operators.labeling import arrival_version
from flowsieve.operators.rollup import find_key_violations
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import (
    arrivals,
    open_read_only_stores,
    create_deployment_with_stores,
)
from flowsieve.session import checkpoint
from flowsieve.sources.inputs import read_table


def hourly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the rollup table and return its totals per hour, protocol and threat label."""
    deployment = create_deployment_with_stores(spark, data_dir)
    reporting.refresh_rollup(deployment)
    return deployment.rollup.read()


HOURLY_TRAFFIC_ROLLUP_SQL = f"WITH {sql.STORED_CTE} {sql.rollup_query('stored')}"


def hourly_threat_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count events per threat label in the 24 hours before ``as_of`` (default: the latest ingestion time)."""
    deployment = create_deployment_with_stores(spark, data_dir)
    if as_of is None:
        max_ingestion_time = (
            reporting.read_stored_flows(deployment)
            .agg(F.max("ingestion_time"))
            .first()[0]
        )
        as_of = max_ingestion_time or datetime.now(timezone.utc)
    return reporting.write_threat_report(
        deployment, as_of, deployment.path("threat_summary.txt")
    )


HOURLY_THREAT_REPORT_SQL = f"""
    WITH {sql.STORED_CTE}, totals AS ({sql.rollup_query("stored")})
    SELECT threat_label, sum(total_events)::BIGINT AS events,
           (row_number() OVER (ORDER BY events DESC, threat_label))::INT AS position,
           '  ' || threat_label || ': ' || events || ' events' AS summary_line
    FROM totals WHERE rollup_hour >= (SELECT max(ingestion_time) FROM stored) - INTERVAL 24 HOURS
    GROUP BY threat_label
"""


def rollup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would violate the rollup table's not-null, length or primary key constraints."""
    normal_flows = read_table(spark, data_dir, "normal_logs")
    return find_key_violations(
        normal_flows, read_table(spark, data_dir, "harmful_logs")
    )


ROLLUP_KEY_CHECK_SQL = f"""
    WITH {sql.STORED_CTE},
    counted AS (
        SELECT date_trunc('hour', ingestion_time) AS rollup_hour, proto AS protocol, threat_label,
               count(*) FILTER (store_name = 'normal') AS normal_events,
               count(*) FILTER (store_name = 'harmful') AS harmful_events
        FROM stored GROUP BY ALL)
    SELECT rollup_hour, protocol, threat_label,
           CASE WHEN protocol IS NULL THEN 'null_protocol'
                WHEN length(protocol) > 32 OR length(threat_label) > 32 THEN 'too_long'
                WHEN normal_events > 0 AND harmful_events > 0 THEN 'in_both_stores' END AS problem,
           normal_events, harmful_events
    FROM counted WHERE problem IS NOT NULL
"""


def rollup_with_missing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the same rollup table after each of three refreshes: normal store only, harmful only, neither."""
    empty_deployment = Deployment.scratch(spark)
    normal_store, harmful_store = open_read_only_stores(spark, data_dir)
    snapshots = []
    for run_no, available_stores in enumerate(
        [{"normal": normal_store}, {"harmful": harmful_store}, {}], start=1
    ):
        deployment = dataclasses.replace(empty_deployment, **available_stores)
        reporting.refresh_rollup(deployment)
        snapshots.append(
            deployment.rollup.read().select(lit(run_no).alias("run_no"), "*")
        )
    return functools.reduce(lambda acc, df: acc.union(df), snapshots)


ROLLUP_WITH_MISSING_STORE_SQL = f"""
    WITH first_run AS ({sql.rollup_query("normal_logs")}),
    later_runs AS (
        {sql.rollup_query("harmful_logs")}
        UNION ALL SELECT * FROM first_run WHERE NOT EXISTS (FROM harmful_logs))
    SELECT 1 AS run_no, * FROM first_run UNION ALL SELECT unnest([2, 3]), * FROM later_runs
"""


def rollup_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the new flows, recompute only the affected hours and return the rollup table."""
    deployment = create_deployment_with_stores(spark, data_dir)
    reporting.refresh_rollup(deployment)
    routing.route_batch(
        deployment,
        checkpoint(arrivals(spark, data_dir)),
        arrival_version(),
        batch="predicted",
    )
    refreshed_hours = reporting.refresh_changed_hours(deployment)
    return deployment.rollup.read().withColumn(
        "hour_touched", timestamp_isin("rollup_hour", refreshed_hours)
    )


ROLLUP_INCREMENTAL_REFRESH_SQL = f"""
    WITH {sql.ARRIVALS_CTE},
    added AS (
        SELECT {sql.STORED_COLUMNS} FROM arrivals WHERE NOT is_harmful
        UNION ALL SELECT {sql.STORED_COLUMNS} FROM winners),
    touched AS (FROM added UNION ALL FROM harmful_logs SEMI JOIN winners USING (log_id)),
    new_stores AS (
        FROM normal_logs UNION ALL FROM added UNION ALL FROM harmful_logs ANTI JOIN winners USING (log_id))
    SELECT *, rollup_hour IN (SELECT date_trunc('hour', ingestion_time) FROM touched) AS hour_touched
    FROM ({sql.rollup_query("new_stores")})
"""

"""Queries that label flows, write them to the normal and harmful stores and audit both stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.deployment import Deployment
from flowsieve.jobs import routing
from flowsieve.jobs.indexing import index_arrivals, sync_index
from flowsieve.jobs.maintenance import regrade
from flowsieve.operators import store_audit
from flowsieve.operators.labeling import routing_counts, with_verdict
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import (
    arrivals,
    open_read_only_stores,
    create_deployment_with_stores,
)
from flowsieve.schemas import STORED_FLOW
from flowsieve.sources.inputs import read_table


def label_and_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicted flow in the store schema, with threat label, severity and routing flag."""
    return arrivals(spark, data_dir).select("arrival_no", *STORED_FLOW)


LABEL_AND_SEVERITY_SQL = f"WITH {sql.ARRIVALS_CTE} SELECT * FROM arrivals"


def batch_routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows routed to the normal and harmful stores per micro-batch."""
    predictions = read_table(spark, data_dir, "predicted_flows")
    return routing_counts(predictions, read_table(spark, data_dir, "label_map"))


BATCH_ROUTING_COUNTS_SQL = """
    SELECT batch_id, count(DISTINCT arrival_no) FILTER (threat_label = 'Normal') AS normal_count,
           count(DISTINCT arrival_no) - normal_count AS harmful_count,
           count(DISTINCT arrival_no) FILTER (threat_label IS NULL) AS unmapped_count,
           count(*) - count(DISTINCT arrival_no) AS replayed_rows
    FROM predicted_flows LEFT JOIN label_map ON label_index = prediction GROUP BY batch_id
"""


def append_normal_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new flows twice to exercise idempotency and return the partitioned normal store."""
    deployment = Deployment.scratch(spark)
    deployment.normal.append(read_table(spark, data_dir, "normal_logs"))
    new_flows = arrivals(spark, data_dir)
    routing.append_normal(deployment, new_flows)
    routing.append_normal(deployment, new_flows)
    return deployment.normal.read()


APPEND_NORMAL_STORE_SQL = f"""
    WITH {sql.ARRIVALS_CTE}
    SELECT * FROM normal_logs UNION ALL SELECT {sql.STORED_COLUMNS} FROM arrivals WHERE NOT is_harmful
"""


def upsert_harmful_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new harmful flows and return the harmful store with each document's merge action."""
    deployment = create_deployment_with_stores(spark, data_dir)
    merge_actions = routing.upsert_harmful(deployment, arrivals(spark, data_dir))
    return (
        deployment.harmful.read()
        .join(merge_actions, "log_id", "left")
        .fillna({"merge_action": "kept"})
    )


UPSERT_HARMFUL_STORE_SQL = f"""
    WITH {sql.ARRIVALS_CTE}
    SELECT {sql.STORED_COLUMNS},
           if(log_id IN (SELECT log_id FROM harmful_logs), 'replaced', 'inserted') AS merge_action
    FROM winners
    UNION ALL SELECT *, 'kept' FROM harmful_logs ANTI JOIN winners USING (log_id)
"""


def harmful_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each new harmful flow against the search index mapping and return its status."""
    validated = index_arrivals(Deployment.scratch(spark), arrivals(spark, data_dir))
    return validated.select(
        "arrival_no",
        "log_id",
        "threat_label",
        "ingestion_time",
        "producer_time",
        "status",
    )


HARMFUL_MAPPING_CHECK_SQL = f"""
    WITH {sql.ARRIVALS_CTE}
    SELECT arrival_no, log_id, threat_label, ingestion_time,
           date_trunc('millisecond', make_timestamp({sql.PRODUCER_MICROS})) AS producer_time,
           CASE WHEN log_id IS NULL THEN 'no_id'
                WHEN producer_timestamp IS NOT NULL AND producer_time IS NULL THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM arrivals WHERE is_harmful
"""


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the harmful store to the search index and return its documents, with both time fields as timestamps."""
    deployment = create_deployment_with_stores(spark, data_dir)
    sync_index(deployment)
    return deployment.documents.read()


SEARCH_INDEX_SYNC_SQL = f"""
    SELECT * EXCLUDE (sent) REPLACE (date_trunc('millisecond', make_timestamp(sent)) AS producer_timestamp)
    FROM (SELECT *, {sql.PRODUCER_MICROS} AS sent FROM harmful_logs)
"""


def regrade_stored_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current severity rule and return the changed documents, flagging those that now need an alert."""
    return regrade(create_deployment_with_stores(spark, data_dir).harmful)


REGRADE_STORED_SEVERITY_SQL = f"""
    SELECT log_id, ingestion_time, threat_label, severity AS old_severity,
           {sql.SEVERITY} AS new_severity, new_severity = 'HIGH' AND NOT alerted AS becomes_pending
    FROM harmful_logs WHERE severity != new_severity
"""


def store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, freshness and pending alerts per store. A missing store is treated as empty."""
    normal, harmful = (
        store_audit.store_summary(store.read())
        for store in open_read_only_stores(spark, data_dir)
    )
    return store_audit.union_stores(normal, harmful)


STORE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{store}' AS store_name, count(*) AS row_count, count(DISTINCT log_id) AS distinct_log_ids,
           count(*) FILTER (severity = 'HIGH' AND NOT alerted) AS pending_alerts,
           min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion
    FROM {store}_logs
    """ for store in ("normal", "harmful"))


def log_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log IDs shared by distinct harmful flows, which would overwrite each other on upsert."""
    predictions = read_table(spark, data_dir, "predicted_flows")
    incoming_flows = with_verdict(predictions, read_table(spark, data_dir, "label_map"))
    return store_audit.find_log_id_collisions(
        read_table(spark, data_dir, "harmful_logs"), incoming_flows
    )


LOG_ID_COLLISIONS_SQL = f"""
    WITH {sql.ARRIVALS_CTE},
    versions AS (
        SELECT *, true AS in_store FROM harmful_logs
        UNION ALL SELECT {sql.STORED_COLUMNS}, false FROM arrivals WHERE is_harmful AND log_id IS NOT NULL)
    SELECT log_id, count(*) AS versions, count(DISTINCT (id, proto, sbytes, dbytes)) AS distinct_flows,
           bool_or(in_store) AS is_stored, min(ingestion_time) AS first_seen,
           max(ingestion_time) AS last_seen
    FROM versions GROUP BY log_id HAVING distinct_flows > 1
"""


def cross_store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows that exist in both stores because they were sent twice and classified differently."""
    normal_flows = read_table(spark, data_dir, "normal_logs")
    return store_audit.find_store_conflicts(
        normal_flows, read_table(spark, data_dir, "harmful_logs")
    )


CROSS_STORE_CONFLICTS_SQL = """
    SELECT log_id, id, h.threat_label, h.severity, h.alerted, h.ingestion_time AS harmful_time,
           count(*) AS normal_rows, max(n.ingestion_time) AS last_normal_time,
           if(last_normal_time > h.ingestion_time, 'normal', 'harmful') AS latest_verdict
    FROM harmful_logs h JOIN normal_logs n USING (log_id, id) GROUP BY 1, 2, 3, 4, 5, 6
"""

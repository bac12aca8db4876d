"""Queries that run a streaming job over a table to completion and return its output."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from flowsieve.deployment import Deployment
from flowsieve.functions.times import hour_start, timestamp_literal
from flowsieve.jobs.catch_up import catch_up
from flowsieve.model.forest import ThreatModel, fit
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.operators.labeling import with_verdict
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import read_repartitioned_lines
from flowsieve.schemas import MESSAGE, MESSAGE_ID, ROLLUP_KEY
from flowsieve.session import materialize_as_parquet, run_in_parallel
from flowsieve.sources.inputs import read_table, stream_table, table_path
from flowsieve.sources.parquet import read_parquet
from flowsieve.streaming.aggregates import start_hourly_rollup
from flowsieve.streaming.classifier import (
    start_classifier,
    verdicts_with_storage_status,
)
from flowsieve.streaming.intake import start_retry_filter
from flowsieve.streaming.progress import ProgressLog, count_published_messages
from flowsieve.streaming.runner import StreamConfig


def _stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_verdict(
        stream_table(spark, data_dir, "predicted_flows"),
        read_table(spark, data_dir, "label_map"),
    )


def _create_deployment_with_model(spark: SparkSession, data_dir: str) -> Deployment:
    deployment = Deployment.scratch(spark)
    deployment.models.save(fit(read_table(spark, data_dir, "labeled_flows")))
    return deployment


def stream_classify_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming classifier and return each verdict with its flow's storage status."""
    deployment = _create_deployment_with_model(spark, data_dir)
    config = StreamConfig.until_caught_up(deployment.checkpoint("classifier"))
    start_classifier(
        deployment, stream_table(spark, data_dir, "flow_messages"), config
    ).awaitTermination()
    return verdicts_with_storage_status(deployment)


def route_alert_and_roll_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run alerting, routing, a second alerting pass and a rollup on one store, and return its harmful documents.

    Each row includes the number of ``alerts`` for its log id and the ``hour_events`` of its rollup group.
    """
    deployment = Deployment.scratch(spark)
    deployment.harmful.adopt(table_path(data_dir, "harmful_logs"))
    catch_up(deployment, _stream_arrivals(spark, data_dir), harmful_only=True)
    alert_counts = (
        deployment.outbox.read().groupBy("log_id").agg(count("*").alias("alerts"))
    )
    hourly_totals = deployment.rollup.read().select(
        *ROLLUP_KEY, col("total_events").alias("hour_events")
    )
    columns = (
        "log_id",
        "id",
        "ingestion_time",
        "proto",
        "threat_label",
        "severity",
        "alerted",
    )
    return (
        deployment.harmful.read()
        .withColumns(
            {"rollup_hour": hour_start("ingestion_time"), "protocol": col("proto")}
        )
        .join(broadcast_if_small(hourly_totals), list(ROLLUP_KEY), "left")
        .join(alert_counts, "log_id", "left")
        .select(*columns, coalesce("alerts", lit(0)).alias("alerts"), "hour_events")
    )


ROUTE_ALERT_AND_ROLL_UP_SQL = f"""
    WITH {sql.ARRIVALS_CTE},
    incoming AS (SELECT {sql.STORED_COLUMNS} FROM winners),
    told AS (FROM (FROM harmful_logs UNION ALL FROM incoming) WHERE severity = 'HIGH' AND NOT alerted)
    SELECT log_id, id, ingestion_time, proto, threat_label, severity, d.alerted OR severity = 'HIGH' AS alerted,
           (SELECT count(*) FROM told WHERE told.log_id = d.log_id) AS alerts,
           CASE WHEN length(proto) <= 32 AND length(threat_label) <= 32
                THEN count(*) OVER (PARTITION BY date_trunc('hour', ingestion_time), proto, threat_label)
           END AS hour_events
    FROM (FROM incoming UNION ALL FROM harmful_logs ANTI JOIN incoming USING (log_id)) d
"""


def retrain_and_restart_stream(
    spark: SparkSession, data_dir: str, switch_at: datetime | None = None
) -> DataFrame:
    """Run the classifier, restart it with a model retrained on the captures, and return all verdicts.

    The restart happens at ``switch_at``, which defaults to midnight on the day of the latest message.
    """
    messages = read_table(spark, data_dir, "flow_messages")
    if switch_at is None:
        latest_msg_time = messages.agg(F.max("msg_time")).first()[0] or datetime.min
        switch_at = datetime.combine(latest_msg_time.date(), time.min)
    is_before_switch = col("msg_time") < timestamp_literal(switch_at)
    deployment = _create_deployment_with_model(spark, data_dir)
    config = StreamConfig.until_caught_up(deployment.checkpoint("classifier"))

    def classify(new_messages: DataFrame) -> None:
        deployment.topic.deliver(new_messages)
        start_classifier(
            deployment, deployment.topic.stream(config.checkpoint), config
        ).awaitTermination()

    def retrain() -> ThreatModel:
        return fit(
            materialize_as_parquet(
                filter_valid_flows(read_repartitioned_lines(spark, data_dir))
            )
        )

    # Run both concurrently so the stream can use the cores left idle between training passes.
    _, model = run_in_parallel(
        spark,
        lambda job: job(),
        [lambda: classify(messages.filter(is_before_switch)), retrain],
    )
    deployment.models.save(model)
    classify(messages.filter(~is_before_switch))
    return deployment.verdicts.read().selectExpr(
        *MESSAGE_ID,
        "model_version AS model_no",
        "attack_cat",
        "label_index",
        "threat_label",
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly rollup table from the prediction stream and return its rows."""
    deployment = Deployment.scratch(spark)
    config = StreamConfig.until_caught_up(deployment.checkpoint("live_rollup"))
    start_hourly_rollup(
        _stream_arrivals(spark, data_dir), deployment.rollup, config
    ).awaitTermination()
    return deployment.rollup.read()


STREAM_HOURLY_ROLLUP_SQL = f"WITH {sql.ARRIVALS_CTE} {sql.rollup_query('arrivals')}"


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages without the duplicates caused by producer retries."""
    deployment = Deployment.scratch(spark)
    path = deployment.path("distinct_messages")
    config = StreamConfig.until_caught_up(deployment.checkpoint("retry_filter"))
    start_retry_filter(
        stream_table(spark, data_dir, "flow_messages"), path, config
    ).awaitTermination()
    return read_parquet(spark, path, MESSAGE).select(
        "msg_key", "msg_value", *MESSAGE_ID, "msg_time"
    )


def stream_harmful_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of harmful flows over ten-minute windows that slide by one minute."""
    deployment = Deployment.scratch(spark)
    config = StreamConfig.until_caught_up(deployment.checkpoint("harmful_share"))
    deployment.harmful_share.start(
        _stream_arrivals(spark, data_dir), config
    ).awaitTermination()
    return deployment.harmful_share.read()


STREAM_HARMFUL_SHARE_SQL = f"""
    WITH {sql.ARRIVALS_CTE}
    SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS flows,
           count(*) FILTER (is_harmful) AS harmful_flows, harmful_flows / flows AS harmful_share
    FROM (SELECT date_trunc('minute', ingestion_time) - to_minutes(unnest(range(10))) AS window_start,
                 is_harmful
          FROM arrivals)
    GROUP BY window_start
"""


def stream_attack_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize harmful flows into bursts by threat label and protocol, with a maximum gap of five minutes."""
    deployment = Deployment.scratch(spark)
    config = StreamConfig.until_caught_up(deployment.checkpoint("attack_bursts"))
    deployment.attack_bursts.start(
        stream_table(spark, data_dir, "harmful_logs"), config
    ).awaitTermination()
    return deployment.attack_bursts.read()


STREAM_ATTACK_BURSTS_SQL = """
    WITH marked AS (
        SELECT *, ingestion_time > lag(ingestion_time) OVER kind + INTERVAL 5 MINUTES AS starts_anew
        FROM harmful_logs WINDOW kind AS (PARTITION BY threat_label, proto ORDER BY ingestion_time)),
    numbered AS (
        SELECT *, count(*) FILTER (starts_anew)
                      OVER (PARTITION BY threat_label, proto ORDER BY ingestion_time) AS burst
        FROM marked)
    SELECT threat_label, proto, min(ingestion_time) AS burst_start, max(ingestion_time) AS burst_end,
           count(*) AS flows, count(*) FILTER (severity = 'HIGH') AS high_flows,
           (sum(sbytes) + sum(dbytes))::DOUBLE AS total_bytes
    FROM numbered GROUP BY threat_label, proto, burst
"""


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-severity flows with no alert delivered within five minutes of ingestion."""
    deployment = Deployment.scratch(spark)
    deployment.overdue_alerts.start(
        stream_table(spark, data_dir, "harmful_logs"),
        stream_table(spark, data_dir, "alert_attempts"),
        StreamConfig.until_caught_up(deployment.checkpoint("overdue_alerts")),
    ).awaitTermination()
    return deployment.overdue_alerts.read()


STREAM_OVERDUE_ALERTS_SQL = f"""
    SELECT h.log_id, ingestion_time, deadline, threat_label, count(DISTINCT attempt_id) AS failed_attempts
    FROM (SELECT *, ingestion_time + INTERVAL 5 MINUTES AS deadline FROM harmful_logs) h
    LEFT JOIN alert_attempts a
        ON a.log_id = h.log_id AND attempted_at BETWEEN ingestion_time AND deadline
    WHERE severity = 'HIGH' GROUP BY ALL HAVING count(*) FILTER ({sql.IS_DELIVERY}) = 0
"""


def stream_progress_report(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Report row count, throughput, duration and backlog per trigger while classifying the retained messages.

    Each trigger covers decoding, scoring and routing. The default batch size scales with the cluster.
    """
    deployment = _create_deployment_with_model(spark, data_dir)
    log = ProgressLog(spark, deployment.path("progress/classifier"))
    messages = stream_table(spark, data_dir, "flow_messages", files_per_trigger)
    log.follow(
        start_classifier(
            deployment,
            messages,
            StreamConfig.until_caught_up(deployment.checkpoint("classifier")),
        )
    )
    trigger_metrics = log.report(
        count_published_messages(read_table(spark, data_dir, "flow_messages"))
    )
    return trigger_metrics.select(lit("classifier").alias("stream_name"), "*")

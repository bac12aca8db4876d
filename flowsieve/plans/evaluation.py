"""Queries that evaluate the deployed model using the predictions in both stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import evaluation
from flowsieve.operators.store_audit import union_stores
from flowsieve.plans import common_sql as sql
from flowsieve.sources.inputs import read_stored_flows, read_table

_MISSED_COLUMNS = (
    "store_name",
    "log_id",
    "id",
    "ingestion_time",
    "proto",
    "service",
    "attack_cat",
    "threat_label",
    "severity",
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true categories against predicted labels."""
    return evaluation.compute_confusion_matrix(read_stored_flows(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT attack_cat, threat_label, count(*) AS flows,
           flows / sum(flows) OVER (PARTITION BY attack_cat) AS share_of_truth,
           flows / sum(flows) OVER (PARTITION BY threat_label) AS share_of_verdict
    FROM stored GROUP BY attack_cat, threat_label
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, since overall metrics can mask errors on rare attacks."""
    return evaluation.class_metrics(read_stored_flows(spark, data_dir))


PER_CLASS_METRICS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT class_name, count(*) FILTER (attack_cat = class_name) AS true_flows,
           count(*) FILTER (threat_label = class_name) AS verdict_flows,
           count(*) FILTER (attack_cat = threat_label) AS correct,
           correct / greatest(verdict_flows, 1) AS class_precision,
           correct / greatest(true_flows, 1) AS class_recall,
           2 * correct / (true_flows + verdict_flows) AS f1
    FROM (SELECT *, unnest(list_distinct([attack_cat, threat_label])) AS class_name FROM stored)
    GROUP BY class_name
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 of the stored predictions, the same metrics that training reports."""
    return evaluation.overall_metrics(read_stored_flows(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
    SELECT coalesce(sum(true_flows), 0)::BIGINT AS flows, coalesce(sum(c.correct), 0)::BIGINT AS correct,
           sum(c.correct) / sum(true_flows) AS accuracy,
           sum(f1 * true_flows) / sum(true_flows) AS weighted_f1
    FROM ({PER_CLASS_METRICS_SQL}) c
"""


def daily_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate and false positive rate per day and protocol."""
    return evaluation.daily_detection_metrics(read_stored_flows(spark, data_dir))


DAILY_DETECTION_QUALITY_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT ingestion_time::DATE AS traffic_day, proto,
           count(*) FILTER (label = 1 AND is_harmful) AS caught,
           count(*) FILTER (label = 1 AND NOT is_harmful) AS missed,
           count(*) FILTER (label = 0 AND is_harmful) AS false_alarms,
           count(*) FILTER (label = 0 AND NOT is_harmful) AS passed,
           count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS unlabeled,
           caught / nullif(caught + missed, 0) AS detection_rate,
           false_alarms / nullif(false_alarms + passed, 0) AS false_alarm_rate
    FROM stored GROUP BY traffic_day, proto
"""


def missed_high_severity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-severity attacks that raise no alert because they were classified as less severe."""
    flows = union_stores(
        read_table(spark, data_dir, "normal_logs"),
        read_table(spark, data_dir, "harmful_logs"),
    )
    return evaluation.find_missed_alerts(flows).select(*_MISSED_COLUMNS)


MISSED_HIGH_SEVERITY_FLOWS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT {sql.comma_join(_MISSED_COLUMNS)} FROM stored
    WHERE attack_cat IN {sql.HIGH_LABELS} AND severity != 'HIGH'
"""

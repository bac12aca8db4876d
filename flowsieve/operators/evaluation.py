"""Classification metrics comparing predictions (``threat_label``) with ground truth (``attack_cat``).

Metrics derive from a single aggregation by class pair, so windows run only over class-level counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from flowsieve.functions.verdicts import ALERT_SEVERITY, LABELS_BY_SEVERITY, severity_of


def _count_class_pairs(flows: DataFrame) -> DataFrame:
    return flows.groupBy("attack_cat", "threat_label").agg(count("*").alias("flows"))


def compute_confusion_matrix(flows: DataFrame) -> DataFrame:
    """Count flows per true and predicted class, with each count's share of both class totals."""

    def share_within(partition_col: str) -> Column:
        return col("flows") / F.sum("flows").over(Window.partitionBy(partition_col))

    return _count_class_pairs(flows).withColumns(
        {
            "share_of_truth": share_within("attack_cat"),
            "share_of_verdict": share_within("threat_label"),
        }
    )


def class_metrics(flows: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every class that appears as a true or predicted label."""
    unpivot_expr = """
        stack(2, attack_cat, flows, 0L, if(attack_cat = threat_label, flows, 0L),
                 threat_label, 0L, flows, 0L)
        AS (class_name, true_flows, verdict_flows, correct)
    """
    return (
        _count_class_pairs(flows)
        .selectExpr(unpivot_expr)
        .groupBy("class_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("true_flows", "verdict_flows", "correct")
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, verdict_flows), 0) AS class_precision",
            "coalesce(try_divide(correct, true_flows), 0) AS class_recall",
            "2 * correct / (true_flows + verdict_flows) AS f1",
        )
    )


def overall_metrics(flows: DataFrame) -> DataFrame:
    """Return accuracy and support-weighted F1 in a single row. Both are null for empty input."""
    return class_metrics(flows).selectExpr(
        "coalesce(sum(true_flows), 0) AS flows",
        "coalesce(sum(correct), 0) AS correct",
        "sum(correct) / sum(true_flows) AS accuracy",
        "sum(f1 * true_flows) / sum(true_flows) AS weighted_f1",
    )


def daily_detection_metrics(flows: DataFrame) -> DataFrame:
    """Evaluate ``is_harmful`` against the binary ``label`` per day and protocol."""
    is_attack = col("label") == 1
    is_benign = col("label") == 0
    is_flagged = col("is_harmful")
    return (
        flows.groupBy(col("ingestion_time").cast("date").alias("traffic_day"), "proto")
        .agg(
            count_if(is_attack & is_flagged).alias("caught"),
            count_if(is_attack & ~is_flagged).alias("missed"),
            count_if(is_benign & is_flagged).alias("false_alarms"),
            count_if(is_benign & ~is_flagged).alias("passed"),
            (count("*") - count_if(is_attack | is_benign)).alias("unlabeled"),
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + missed) AS detection_rate",
            "try_divide(false_alarms, false_alarms + passed) AS false_alarm_rate",
        )
    )


def find_missed_alerts(flows: DataFrame) -> DataFrame:
    """Return flows whose true category requires an alert but whose stored severity does not trigger one."""
    should_alert = col("attack_cat").isin(*LABELS_BY_SEVERITY[ALERT_SEVERITY])
    return flows.filter(should_alert & (col("severity") != ALERT_SEVERITY))


def threshold_curve(scored_flows: DataFrame) -> DataFrame:
    """Compute the ROC curve: true and false positives at each ``harm_score`` threshold from 0 to 100 percent.

    The binary ``label`` is the ground truth. Flows are bucketed by the highest threshold they meet,
    so the running totals cover only 101 rows.
    """
    score = col("harm_score")
    rounded_pct = F.round(col("harm_score") * 100).cast("int")
    threshold_pct = when(score >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    all_thresholds = scored_flows.sparkSession.range(
        0, 101, numPartitions=1
    ).selectExpr("int(id)", "int(NULL)")
    counts = (
        scored_flows.select(threshold_pct.alias("threshold_pct"), "label")
        .union(all_thresholds)
        .groupBy("threshold_pct")
        .agg(
            count_if(col("label") == 1).alias("attacks"),
            count_if(col("label") == 0).alias("benign"),
        )
    )
    return counts.selectExpr(
        "threshold_pct",
        "sum(attacks) OVER () AS attack_flows",
        "sum(benign) OVER () AS normal_flows",
        "sum(attacks) OVER (ORDER BY threshold_pct DESC) AS caught",
        "sum(benign) OVER (ORDER BY threshold_pct DESC) AS false_alarms",
    ).selectExpr(
        "*",
        "try_divide(caught, attack_flows) AS detection_rate",
        "try_divide(false_alarms, normal_flows) AS false_alarm_rate",
    )


def verdict_changes(flows: DataFrame) -> DataFrame:
    """Count flows and correct predictions per ``old_label``/``new_label`` pair, flagging label and severity changes."""
    old_label = col("old_label")
    new_label = col("new_label")
    return flows.groupBy(old_label, new_label).agg(
        severity_of(old_label).alias("old_severity"),
        severity_of(new_label).alias("new_severity"),
        (old_label != new_label).alias("label_changed"),
        (severity_of(old_label) != severity_of(new_label)).alias("severity_changed"),
        count("*").alias("messages"),
        count_if(col("attack_cat") == old_label).alias("old_correct"),
        count_if(col("attack_cat") == new_label).alias("new_correct"),
    )

"""Queries for model training and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from flowsieve.deployment import Deployment
from flowsieve.functions.flows import is_complete, is_scorable
from flowsieve.functions.verdicts import ALERT_SEVERITY, severity_of
from flowsieve.jobs.bring_up import bring_up
from flowsieve.jobs.ingestion import backfill_scores
from flowsieve.jobs.training import compare_models, train, tune
from flowsieve.model.clusters import cluster_by_shape
from flowsieve.model.explain import with_feature_contributions
from flowsieve.model.forest import fit, max_concurrent_forests
from flowsieve.model.novelty import with_novelty_score
from flowsieve.model.split import TRAIN, part, with_split
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.operators.evaluation import threshold_curve
from flowsieve.operators.messages import scorable
from flowsieve.operators.ranking import with_global_row_number
from flowsieve.plans.common import read_decoded_messages, read_repartitioned_lines
from flowsieve.schemas import FEATURES, MESSAGE_ID
from flowsieve.session import (
    materialize_as_parquet,
    checkpoint,
    run_in_parallel,
    create_small_dataframe,
)
from flowsieve.sources.inputs import read_table

_QUALITY = {"accuracy": "double", "weighted_f1": "double"}


def train_threat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the captures, save the model and return one row of counts and holdout metrics."""
    report = train(
        read_repartitioned_lines(spark, data_dir), Deployment.scratch(spark).models
    )
    return create_small_dataframe(
        spark, [report], dict.fromkeys(report._fields, "bigint") | _QUALITY
    )


def end_to_end_bring_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, start the classifier, publish the captures and return one row reconciling the flow counts."""
    report = bring_up(
        Deployment.scratch(spark), read_repartitioned_lines(spark, data_dir)
    )
    return create_small_dataframe(
        spark, [report], dict.fromkeys(report._fields, "bigint")
    )


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete labeled flow with a random forest fitted on the training split only."""
    flows = with_split(
        read_table(spark, data_dir, "labeled_flows").filter(is_complete())
    )
    predictions = fit(part(flows, TRAIN)).score(repartition_to_cores(flows))
    return predictions.selectExpr(
        "id",
        "proto",
        "sbytes",
        "attack_cat",
        "split_name",
        "threat_label AS predicted_label",
    )


def backfill_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's retained messages with a saved model and return the predictions and confidences."""
    deployment = Deployment.scratch(spark)
    deployment.models.save(fit(read_table(spark, data_dir, "labeled_flows")))
    backfill_scores(
        read_table(spark, data_dir, "flow_messages"),
        deployment.models,
        deployment.scores,
    )
    return deployment.scores.read()


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's 42 features by importance."""
    return fit(read_table(spark, data_dir, "labeled_flows")).feature_importance(spark)


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for the default random forest and three smaller ones, saving the best model."""
    trials = tune(
        read_table(spark, data_dir, "labeled_flows"), Deployment.scratch(spark).models
    )
    size_fields = {"num_trees": "int", "max_depth": "int", "complete_rows": "bigint"}
    return create_small_dataframe(
        spark, trials, size_fields | _QUALITY | {"is_best": "boolean"}
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how retraining on the captures would change the retained messages' labels and severities."""
    deployed, candidate = (Deployment.scratch(spark).models for _ in range(2))
    training_sets = {
        deployed: read_table(spark, data_dir, "labeled_flows"),
        candidate: materialize_as_parquet(
            filter_valid_flows(read_repartitioned_lines(spark, data_dir))
        ),
    }
    parallelism = max_concurrent_forests(
        spark, max(flows.count() for flows in training_sets.values())
    )
    run_in_parallel(
        spark,
        lambda store: store.save(fit(training_sets[store])),
        list(training_sets),
        parallelism,
    )
    return compare_models(
        read_table(spark, data_dir, "flow_messages"), deployed, candidate
    )


def detection_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives and false positives at each harm score threshold."""
    model = fit(read_table(spark, data_dir, "labeled_flows"))
    return threshold_curve(
        model.score(
            scorable(read_decoded_messages(spark, data_dir, [*FEATURES, "label"]))
        )
    )


def explain_alert_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contributing features for each message classified as high severity."""
    model = fit(read_table(spark, data_dir, "labeled_flows"))
    predictions = model.score(scorable(read_decoded_messages(spark, data_dir)))
    alerts = predictions.filter(severity_of(col("threat_label")) == ALERT_SEVERITY)
    return with_feature_contributions(alerts, model).select(
        *MESSAGE_ID,
        "log_id",
        "threat_label",
        "confidence",
        "base_rate",
        "position",
        "feature_name",
        "feature_value",
        "contribution",
    )


def harmful_flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each harmful flow to the nearest of eight traffic clusters."""
    clustered = cluster_by_shape(read_table(spark, data_dir, "harmful_logs"))
    return clustered.select(
        "log_id", "threat_label", "cluster_id", "centre", "squared_distance"
    )


def novel_flow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scorable messages by novelty score relative to the training set."""
    live_flows = read_decoded_messages(spark, data_dir).filter(is_scorable())
    scores = with_novelty_score(
        live_flows, read_table(spark, data_dir, "labeled_flows")
    ).select(
        *MESSAGE_ID,
        "log_id",
        "proto",
        "service",
        "attack_cat",
        "novelty_score",
        "oddest_feature",
    )
    # Checkpoint to avoid scoring every message twice: ranking samples its input before the full read.
    return with_global_row_number(
        checkpoint(scores), "position", [desc("novelty_score"), *MESSAGE_ID]
    )

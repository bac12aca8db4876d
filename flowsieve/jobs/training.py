"""Train, tune and save the threat classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from flowsieve.functions.flows import is_complete
from flowsieve.model.forest import STANDARD_FOREST, ForestParams, fit, fit_forests
from flowsieve.model.registry import ModelRegistry, save_labels
from flowsieve.model.split import TEST, TRAIN, part, with_split
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.operators.categories import compare_label_indices
from flowsieve.operators.evaluation import verdict_changes
from flowsieve.operators.messages import decode, scorable
from flowsieve.schemas import FEATURES, FLOW, MESSAGE_ID
from flowsieve.session import materialize_as_parquet, checkpoint, run_in_parallel

logger = logging.getLogger(__name__)

MIN_TRAINING_ROWS = 20
MAX_DICTIONARY_LABELS = 100_000
TUNING_GRID = tuple(
    ForestParams(trees, depth) for trees in (20, 100) for depth in (5, 10)
)


class TrainingReport(NamedTuple):
    """Row counts and test set metrics for a training run."""

    total_rows: int
    complete_rows: int
    train_rows: int
    test_rows: int
    accuracy: float | None
    weighted_f1: float | None


class TuningTrial(NamedTuple):
    """Hyperparameters and test set metrics for one trial of a tuning run."""

    num_trees: int
    max_depth: int
    complete_rows: int
    accuracy: float | None
    weighted_f1: float | None
    is_best: bool


def train(
    lines: DataFrame,
    registry: ModelRegistry,
    params: ForestParams = STANDARD_FOREST,
    labels_path: str | None = None,
) -> TrainingReport:
    """Train a random forest on 80% of the valid capture lines, evaluate it on the rest and save it.

    The label dictionary is saved with the model, and also copied to ``labels_path`` if given.
    """
    # The split key excludes the file name, so moving the captures does not change the split.
    split = with_split(
        filter_valid_flows(lines), by=["line_no", *FLOW], seed=params.seed
    )
    # Compute is_complete at write time so the counts below do not scan every feature column.
    flows = materialize_as_parquet(
        split.select(
            *FEATURES, "attack_cat", "split_name", is_complete().alias("is_complete")
        )
    )
    total_rows, complete_rows, test_rows = flows.agg(
        count("*"), count_if("is_complete"), count_if(col("split_name") == TEST)
    ).first()
    if total_rows < MIN_TRAINING_ROWS:
        logger.warning(
            "Only %d flows to learn from; do not trust this model.", total_rows
        )

    model = fit(part(flows, TRAIN), params)
    metrics = model.evaluate(part(flows, TEST))
    version = registry.save(model)
    if labels_path:
        save_labels(registry.spark, labels_path, model.labels)
    report = TrainingReport(
        total_rows, complete_rows, total_rows - test_rows, test_rows, *metrics
    )
    logger.info("Saved model %d: %s", version, report)
    return report


def tune(
    flows: DataFrame,
    registry: ModelRegistry,
    grid: Sequence[ForestParams] = TUNING_GRID,
) -> list[TuningTrial]:
    """Run a grid search on a single train/test split, and save the model with the best weighted F1.

    Ties are broken by inference cost: fewer trees, then lower depth.
    """
    complete = with_split(flows.filter(is_complete()))
    grid = sorted(grid, key=lambda params: (params.num_trees, params.max_depth))
    models = fit_forests(part(complete, TRAIN), grid)
    metrics = run_in_parallel(
        flows.sparkSession, lambda model: model.evaluate(part(complete, TEST)), models
    )
    f1_scores = [weighted_f1 or 0 for _, weighted_f1 in metrics]
    best_index = f1_scores.index(max(f1_scores))
    registry.save(models[best_index])
    complete_rows = complete.count()
    return [
        TuningTrial(
            params.num_trees,
            params.max_depth,
            complete_rows,
            *metrics[i],
            i == best_index,
        )
        for i, params in enumerate(grid)
    ]


def compare_models(
    messages: DataFrame, deployed: ModelRegistry, candidate: ModelRegistry
) -> DataFrame:
    """Score retained messages with two saved models in one pass, and return ``verdict_changes``. Read-only."""
    flows = scorable(decode(repartition_to_cores(messages, MESSAGE_ID))).select(
        *FEATURES, "attack_cat"
    )
    scored_by_deployed = (
        deployed.load()
        .score(flows)
        .select(*flows.columns, col("threat_label").alias("old_label"))
    )
    scored_by_both = (
        candidate.load()
        .score(scored_by_deployed)
        .withColumnRenamed("threat_label", "new_label")
    )
    changes = checkpoint(verdict_changes(scored_by_both))
    total_exprs = (
        f"coalesce(sum(messages) FILTER (WHERE {field}_changed), 0)"
        for field in ("label", "severity")
    )
    logger.info(
        "%d messages would change their label, and %d their severity.",
        *changes.selectExpr(*total_exprs).first(),
    )
    return changes


def refresh_label_dictionary(
    flows: DataFrame, deployed: DataFrame, labels_path: str
) -> DataFrame:
    """Rebuild and save the label dictionary from training flows, and return its diff against the deployed one."""
    changes = checkpoint(compare_label_indices(flows, deployed))
    entries = changes.filter(col("new_index").isNotNull()).select(
        "new_index", "threat_label"
    )
    labels = [label for _, label in sorted(entries.take(MAX_DICTIONARY_LABELS + 1))]
    if len(labels) > MAX_DICTIONARY_LABELS:
        raise ValueError(
            f"More than {MAX_DICTIONARY_LABELS} attack categories cannot be classes."
        )
    save_labels(flows.sparkSession, labels_path, labels)
    return changes

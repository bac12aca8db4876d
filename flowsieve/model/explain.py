"""Per-prediction feature contributions.

Each split on a flow's decision path changes the probability of the predicted class. That change
is attributed to the split feature and averaged over the trees. The contributions sum exactly to
the prediction's confidence minus the base rate of its class.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, elt, get, pandas_udf, posexplode_outer

from flowsieve.functions.expressions import lookup_by_index
from flowsieve.model.forest import ThreatModel
from flowsieve.schemas import FEATURES
from flowsieve.session import new_workspace_path


def with_feature_contributions(
    verdicts: DataFrame, model: ThreatModel, count: int = 5
) -> DataFrame:
    """Explode each scored flow into one row for each of its top ``count`` contributing features.

    Adds ``base_rate``, ``position``, ``feature_name``, ``feature_value`` and ``contribution``.
    """
    contribution_udf = _make_contribution_udf(verdicts.sparkSession, model, count)
    # Unlike an array lookup, ``elt`` casts only the selected value to a string.
    feature_value = elt(
        col("feature") + 1, *(col(name).cast("string") for name in FEATURES)
    )
    return (
        model.encode(verdicts)
        .withColumn(
            "credit",
            contribution_udf(vector_to_array(col("features")), col("label_index")),
        )
        .select("*", posexplode_outer("credit.features").alias("rank", "feature"))
        .select(
            *verdicts.columns,
            "credit.base_rate",
            (col("rank") + 1).alias("position"),
            lookup_by_index(FEATURES, col("feature")).alias("feature_name"),
            feature_value.alias("feature_value"),
            get("credit.contributions", "rank").alias("contribution"),
        )
    )


def _read_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pd.DataFrame:
    """Save the forest and read back its nodes in tree order, since MLlib does not expose them to Python."""
    path = new_workspace_path(spark)
    forest.save(path)
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*", "nodeData.split.*")
        .drop("split")
    )
    return nodes.toArrow().to_pandas().sort_values(["treeID", "id"], ignore_index=True)


def _build_node_arrays(
    spark: SparkSession, model: ThreatModel
) -> dict[str, np.ndarray]:
    """Flatten the nodes of all trees into arrays, whose size is bounded by tree count and depth."""
    nodes = _read_forest_nodes(spark, model.forest)
    root_index = nodes.index.to_numpy() - nodes["id"].to_numpy()
    is_leaf = nodes["leftChild"].to_numpy() < 0
    is_categorical = nodes["numCategories"].to_numpy() > 0
    splits = nodes["leftCategoriesOrThreshold"]

    # Row 0 is reserved as a sentinel for nodes without a categorical split.
    goes_left = np.zeros(
        (is_categorical.sum() + 1, max(nodes["numCategories"].max(), 1)), dtype=bool
    )
    for row, categories in enumerate(splits[is_categorical], start=1):
        goes_left[row, categories.astype(int)] = True
    class_counts = np.stack(nodes["impurityStats"])
    # Both child pointers of a leaf point to the leaf itself.
    children = [
        np.where(is_leaf, nodes.index, root_index + nodes[side])
        for side in ("rightChild", "leftChild")
    ]
    return {
        "roots": np.unique(root_index),
        "feature": nodes["featureIndex"].clip(lower=0).to_numpy(np.intp),
        "threshold": np.array([split[0] if len(split) else 0.0 for split in splits]),
        "category_row": np.cumsum(is_categorical) * is_categorical,
        "goes_left": goes_left,
        # Node i has its right child at index 2 * i and its left child at 2 * i + 1.
        "children": np.column_stack(children).ravel(),
        "probability": class_counts
        / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
    }


def _make_contribution_udf(
    spark: SparkSession, model: ThreatModel, count: int
) -> Callable[[Column, Column], Column]:
    broadcast_nodes = spark.sparkContext.broadcast(_build_node_arrays(spark, model))

    @pandas_udf("base_rate double, features array<int>, contributions array<double>")
    def compute_contributions(
        features: pd.Series, label_index: pd.Series
    ) -> pd.DataFrame:
        nodes = broadcast_nodes.value
        predicted_class = label_index.to_numpy(np.intp)
        probability = nodes["probability"]
        # Flatten in column-major order, so the values that adjacent rows read at a node are contiguous.
        values = np.stack(features.to_numpy()).T.ravel()
        row_index = np.arange(len(predicted_class))
        feature_offset = nodes["feature"] * len(row_index)
        has_categorical_splits = len(nodes["goes_left"]) > 1
        contributions = np.zeros_like(values)
        for root in nodes["roots"]:
            node = np.full(len(row_index), root)
            node_prob = probability[root].take(predicted_class)
            while True:
                flat_index = feature_offset.take(node) + row_index
                value = values.take(flat_index)
                go_left = value <= nodes["threshold"].take(node)
                if has_categorical_splits:
                    category_row = nodes["category_row"].take(node)
                    is_categorical = category_row > 0
                    go_left[is_categorical] = nodes["goes_left"][
                        category_row[is_categorical], value[is_categorical].astype(int)
                    ]
                child = nodes["children"].take(2 * node + go_left)
                if np.array_equal(child, node):
                    break
                child_prob = probability.take(
                    child * probability.shape[1] + predicted_class
                )
                contributions[flat_index] += child_prob - node_prob
                node, node_prob = child, child_prob
        contributions = contributions.reshape(-1, len(row_index)).T
        # A tree with an empty bootstrap sample has all-zero probabilities and does not vote.
        root_votes = probability[nodes["roots"]].sum(axis=0)
        top_features = np.argsort(-contributions, axis=1, kind="stable")[
            :, :count
        ].astype(np.int32)
        return pd.DataFrame(
            {
                "base_rate": root_votes[predicted_class] / root_votes.sum(),
                "features": list(top_features),
                "contributions": list(
                    np.take_along_axis(contributions, top_features, axis=1)
                    / root_votes.sum()
                ),
            }
        )

    return compute_contributions

"""Novelty detection: score how far a flow deviates from the training traffic.

The classifier assigns every flow to a known class, often with high confidence. This module instead
summarizes the training traffic as a few dozen k-means clusters, each with its own per-feature
variance, and scores a flow against the nearest one. No labels are used.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    log,
    posexplode,
    posexplode_outer,
    signum,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    var_pop,
    zip_with,
)

from flowsieve.functions.expressions import (
    array_sum,
    prevent_inlining,
    array_argmax,
    lookup_by_index,
)
from flowsieve.functions.flows import finite_or_null, is_complete, numeric_features
from flowsieve.model.clusters import PARTITIONS, fit_kmeans
from flowsieve.operators.categories import index_categories, with_category_indices
from flowsieve.schemas import CATEGORICAL_FEATURES, FEATURES
from flowsieve.session import cached, checkpoint

# Added to each cluster's variance, so a feature that is constant within the cluster cannot dominate.
VARIANCE_FLOOR = 0.05
# The z-score assigned to a protocol, service or state not seen in training.
UNSEEN_DEVIATION = 5.0


def with_novelty_score(
    live: DataFrame,
    training: DataFrame,
    num_clusters: int = 64,
    seed: int = 42,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Add ``novelty_score`` and ``oddest_feature`` (the most anomalous feature) to uncleaned live flows.

    The score is the root mean square of a flow's z-scores within its nearest cluster, so traffic
    similar to the training set scores about 1 or less. Missing values contribute zero deviation,
    whereas the zeros imputed during cleaning would look like anomalies.
    """
    complete_flows = training.filter(is_complete())
    point = _standardized_features(complete_flows)
    with cached(
        complete_flows.select(_fill_nulls_with_zero(point).alias("point"))
    ) as training_points:
        model = fit_kmeans(
            training_points, num_clusters, seed, tolerance=0.05, partitions=partitions
        )
        if model is None:
            raise ValueError("No training flow has every numeric feature.")
        cluster_stats = checkpoint(
            _cluster_stats(_assign_cluster(training_points, model))
        )

    def squared_z_score(value: Column, stats: Column) -> Column:
        return coalesce((value - stats["mean"]) ** 2 / stats["variance"], lit(0.0))

    unseen_penalties = (
        expr(
            f"if({name} IS NOT NULL AND {name}_index IS NULL, {UNSEEN_DEVIATION**2}D, 0)"
        )
        for name in CATEGORICAL_FEATURES
    )
    squared_z_scores = concat(
        zip_with("point", "usual", squared_z_score), array(*unseen_penalties)
    )
    return (
        with_category_indices(live, checkpoint(index_categories(training)))
        .withColumn("point", prevent_inlining(point))
        .transform(_assign_cluster, model)
        # Small enough to broadcast: one row per cluster.
        .join(broadcast(cluster_stats), "cluster_id", "left")
        .withColumn("squares", prevent_inlining(squared_z_scores))
        .select(
            *live.columns,
            sqrt(array_sum(col("squares")) / len(FEATURES)).alias("novelty_score"),
            lookup_by_index(FEATURES, array_argmax(col("squares"))).alias(
                "oddest_feature"
            ),
        )
    )


def _standardized_features(training: DataFrame) -> Column:
    """Apply a signed log transform to the numeric features and standardize them with training statistics."""
    log_features = transform(
        numeric_features(), lambda x: signum(finite_or_null(x)) * log(F.abs(x) + 1)
    )
    feature_stats = (
        training.select(posexplode_outer(log_features).alias("axis", "value")).groupBy(
            "axis"
        )
        # Round away floating-point differences caused by nondeterministic summation order.
        .agg(F.round(avg("value"), 6), F.round(stddev_pop("value"), 6))
    )
    stats_by_axis = [
        [mean or 0.0, stddev or 1.0]
        for _, mean, stddev in sorted(feature_stats.collect())
    ]
    stats_literal = lit(stats_by_axis).cast("array<array<double>>")
    return zip_with(
        log_features, stats_literal, lambda x, stats: (x - stats[0]) / stats[1]
    )


def _fill_nulls_with_zero(point: Column) -> Column:
    return transform(point, lambda x: coalesce(x, lit(0.0)))


def _assign_cluster(points: DataFrame, model: KMeansModel) -> DataFrame:
    return model.transform(
        points.withColumn(
            "features", array_to_vector(_fill_nulls_with_zero(col("point")))
        )
    )


def _cluster_stats(points: DataFrame) -> DataFrame:
    """Compute each cluster's per-feature mean and variance as the array column ``usual``."""
    return (
        points.select("cluster_id", posexplode("point").alias("axis", "value"))
        .groupBy("cluster_id", "axis")
        .agg(
            avg("value").alias("mean"),
            (var_pop("value") + VARIANCE_FLOOR).alias("variance"),
        )
        .groupBy("cluster_id")
        .agg(
            sort_array(collect_list(struct("axis", "mean", "variance"))).alias("usual")
        )
    )

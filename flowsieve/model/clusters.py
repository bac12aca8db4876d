"""Groups of flows with a similar traffic shape."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    greatest,
    lit,
    log1p,
    xxhash64,
)

from flowsieve.functions.flows import finite_or_null
from flowsieve.session import cached

SHAPE_FEATURES = ("dur", "spkts", "dpkts", "sbytes", "dbytes")

# The tasks that share the distinct points. Like the seed, their number decides the random start.
PARTITIONS = 8

_MAX_ITERATIONS = 200


def fit_kmeans(
    rows: DataFrame,
    count: int,
    seed: int = 42,
    tolerance: float = 1e-3,
    partitions: int = PARTITIONS,
) -> KMeansModel | None:
    """Run k-means on the arrays in column ``point``; None if there are no rows.

    It ends when no centre moves by more than ``tolerance`` times the spread of the points. Equal
    points are merged into one weighted point, and laid out by their values alone, so neither the
    order of the input, the cluster nor a recomputed partition changes the random start. Raise
    ``partitions`` so that each holds a few million points at most.
    """
    points = (
        rows.groupBy("point")
        .agg(F.count("*").alias("weight"))
        .repartition(partitions, xxhash64("point"))
        .sortWithinPartitions(xxhash64("point"))
        .select(array_to_vector(col("point")).alias("features"), "weight")
    )
    with cached(points):
        if points.isEmpty():
            return None
        variances = points.agg(
            Summarizer.variance(col("features"), col("weight"))
        ).first()[0]
        kmeans = KMeans(
            k=count,
            seed=seed,
            weightCol="weight",
            predictionCol="cluster_id",
            # The block solver fails when there are fewer distinct points than centres.
            solver="row",
            maxIter=_MAX_ITERATIONS,
            tol=tolerance * math.sqrt(sum(variances)),
        )
        return kmeans.fit(points)


def cluster_by_shape(
    flows: DataFrame, count: int = 8, seed: int = 42, partitions: int = PARTITIONS
) -> DataFrame:
    """Add each flow's nearest ``cluster_id``, that ``centre`` and its ``squared_distance``.

    A flow's point is ``ln(1 + x)`` of the shape measures, where a negative or non-finite one is 0.
    """
    coordinates = (
        log1p(greatest(finite_or_null(col(name)), lit(0.0))) for name in SHAPE_FEATURES
    )
    points = flows.withColumn("point", array(*coordinates))
    model = fit_kmeans(points, count, seed, partitions=partitions)
    # Rounding hides the order in which tasks happened to add up their points.
    centres = (
        [centre.round(10).tolist() for centre in model.clusterCenters()]
        if model
        else []
    )
    distances = array(
        *(
            sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centre))
            for centre in centres
        )
    )
    nearest = (array_position("distances", array_min("distances")) - 1).cast("int")
    return points.withColumn("distances", distances.cast("array<double>")).select(
        *flows.columns,
        nearest.alias("cluster_id"),
        get(lit(centres).cast("array<array<double>>"), nearest).alias("centre"),
        array_min("distances").alias("squared_distance"),
    )

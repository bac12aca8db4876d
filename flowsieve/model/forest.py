"""Random forest classifier that predicts the attack category of a flow.

Training is deterministic for the same flows and parameters, regardless of cluster or file layout.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    pmod,
    unwrap_udt,
    xxhash64,
)

from flowsieve.functions.expressions import (
    array_sum,
    split_codegen,
    prevent_inlining,
    array_argmax,
    lookup_by_index,
)
from flowsieve.functions.flows import is_complete
from flowsieve.functions.verdicts import NORMAL, UNKNOWN
from flowsieve.operators.categories import collect_vocabulary
from flowsieve.operators.evaluation import overall_metrics
from flowsieve.schemas import CATEGORICAL_FEATURES, FEATURES, FLOW, NUMERIC_FEATURES
from flowsieve.session import cached, run_in_parallel, create_small_dataframe

# Split thresholds are midpoints of two values, so training clamps infinities to keep them finite.
_LARGEST_FEATURE = 1e300
_SORTED_FEATURES = 12
# A flow with more duplicates than this is collapsed into this many rows with higher weights.
_ROWS_PER_FLOW = 1024
# Every task shuffles gigabytes of histograms regardless of its row count, so it takes this many
# rows to justify the overhead of another four tasks.
_FEW_ROWS = 800_000
_FEWEST_TASKS = 4
# Multiples of 12 tasks divide evenly across executors with 2, 3, 4 or 6 cores.
_TASK_STEP = 12
# MLlib uses about 700 bytes per row for 100 trees, so this keeps a task's rows under 1 GB.
_MOST_ROWS_PER_TASK = 1_400_000


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 200
    seed: int = 42
    partitions: int | None = None
    """Number of training partitions. Like the seed, it affects each tree's bootstrap sample.
    None scales it with the row count, independently of cluster size."""
    max_training_rows: int | None = None
    """Downsample complete flows by content hash to about this many rows. None uses all rows."""
    histogram_megabytes: int = 256
    """Memory per task for split statistics. Higher values mean fewer passes over a large training set."""

    def tasks_for(self, rows: int) -> int:
        """Return the number of tasks to use for the given training row count."""
        overhead_limit = _FEWEST_TASKS * math.ceil(rows / _FEW_ROWS)
        tasks_for_memory = _TASK_STEP * math.ceil(
            rows / (_TASK_STEP * _MOST_ROWS_PER_TASK)
        )
        return self.partitions or min(overhead_limit, tasks_for_memory)


STANDARD_FOREST = ForestParams()


@dataclass(frozen=True)
class ThreatModel:
    """A fitted random forest with its feature encoder and class labels.

    The class index after the last label represents flows without a known category and maps to ``UNKNOWN``.
    """

    encoder: PipelineModel
    forest: RandomForestClassificationModel
    labels: tuple[str, ...]
    version: int | None = None

    def __post_init__(self) -> None:
        self.forest.setRawPredictionCol("_votes").setProbabilityCol(
            ""
        ).setPredictionCol("")

    def encode(self, flows: DataFrame) -> DataFrame:
        """Add the ``features`` vector used as input to the forest."""
        return self.encoder.transform(flows).select(*flows.columns, "features")

    def score(self, flows: DataFrame) -> DataFrame:
        """Classify a batch or stream of flows with no missing numeric features.

        Adds ``label_index``, its ``threat_label``, that class's probability as ``confidence``, and
        the total probability of all non-normal classes as ``harm_score``.
        """
        label_index = array_argmax(col("_votes"))
        total_votes = col("_all_votes")
        normal_votes = (
            get("_votes", self.labels.index(NORMAL))
            if NORMAL in self.labels
            else lit(0.0)
        )
        return (
            PipelineModel([self.encoder, self.forest])
            .transform(flows if flows.isStreaming else self._alike_together(flows))
            # Evaluate the forest once per row for all outputs, regardless of downstream filters.
            .withColumn("_votes", prevent_inlining(unwrap_udt("_votes")["values"]))
            .withColumn("_all_votes", array_sum(col("_votes")))
            .select(
                *flows.columns,
                label_index.alias("label_index"),
                coalesce(lookup_by_index(self.labels, label_index), lit(UNKNOWN)).alias(
                    "threat_label"
                ),
                (array_max("_votes") / total_votes).alias("confidence"),
                (1 - normal_votes / total_votes).alias("harm_score"),
            )
        )

    def evaluate(self, flows: DataFrame) -> tuple[float | None, float | None]:
        """Return accuracy and weighted F1 on the complete labelled flows. Both are None if there are none."""
        predictions = self.score(flows.filter(is_complete())).fillna(
            {"attack_cat": UNKNOWN}
        )
        return tuple(
            overall_metrics(predictions).select("accuracy", "weighted_f1").first()
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features by their share of the forest's decrease in Gini impurity."""
        rows = [
            (*item, rank) for rank, item in enumerate(self._ranked_features, start=1)
        ]
        return create_small_dataframe(
            spark,
            rows,
            {"feature_name": "string", "importance": "double", "position": "int"},
        )

    @functools.cached_property
    def _ranked_features(self) -> list[tuple[str, float]]:
        importances = zip(
            FEATURES, self.forest.featureImportances.toArray().tolist(), strict=True
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def _alike_together(self, flows: DataFrame) -> DataFrame:
        """Sort flows within each partition by the magnitude of the most important features.

        Scoring is memory-bound. After sorting, adjacent rows follow similar decision paths whose nodes
        are still in the CPU cache, which cuts scoring time by about 20%.
        """
        sort_keys = (
            expr(
                name
                if name in CATEGORICAL_FEATURES
                else f"rint(ln(abs(double({name})) + 1))"
            )
            for name, _ in self._ranked_features[:_SORTED_FEATURES]
        )
        return flows.sortWithinPartitions(*sort_keys)


def fit(flows: DataFrame, params: ForestParams = STANDARD_FOREST) -> ThreatModel:
    """Train a model to predict ``attack_cat`` from the features of labelled flows."""
    return fit_forests(flows, [params])[0]


def fit_forests(
    flows: DataFrame, param_grid: Sequence[ForestParams]
) -> list[ThreatModel]:
    """Fit one forest per parameter set on the same rows, sampled and partitioned using the first set.

    Categories and labels are indexed by their frequency across all flows, but only complete flows
    are used for training. The trees treat category indices as ordinal, so a column's cardinality
    may exceed the number of bins.
    """
    complete_flows = flows.filter(is_complete())
    if not (row_count := complete_flows.count()):
        raise ValueError("No training flow has every numeric feature.")
    vocabulary = collect_vocabulary(flows, [*CATEGORICAL_FEATURES, "attack_cat"])
    labels = vocabulary.pop("attack_cat")
    indexer = _build_indexer(vocabulary)
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *indexer.getOutputCols()], outputCol="features"
    )
    encoder = PipelineModel([indexer, assembler])
    encoded = _build_indexer({"attack_cat": labels}).transform(
        encoder.transform(
            _sample_and_partition(complete_flows, row_count, param_grid[0])
        )
    )
    parallelism = max_concurrent_forests(flows.sparkSession, row_count)
    # Clear the indexer's metadata so that MLlib treats every feature as continuous.
    examples = encoded.select("features", "attack_cat_index", "weight").withMetadata(
        "features", {}
    )
    # MLlib reads the examples three times and its own copy dozens of times. Blocks being read cannot
    # be evicted, so caching the examples in memory would spill that copy to disk.
    with cached(examples, StorageLevel.DISK_ONLY):
        forests = run_in_parallel(
            flows.sparkSession,
            lambda params: _grow(examples, params),
            param_grid,
            parallelism,
        )
    return [ThreatModel(encoder, forest, tuple(labels)) for forest in forests]


def max_concurrent_forests(spark: SparkSession, rows: int) -> int:
    """Return how many forests the cluster should train concurrently for the given row count.

    Each forest caches its own copy of the rows, and anything that does not fit in memory is reread on every pass.
    """
    return max(
        _MOST_ROWS_PER_TASK * spark.sparkContext.defaultParallelism // max(rows, 1), 1
    )


def _build_indexer(values_by_column: dict[str, list[str]]) -> StringIndexerModel:
    # An indexer needs at least one label, even for an all-null column.
    labels = [values or [UNKNOWN] for values in values_by_column.values()]
    output_cols = [f"{column}_index" for column in values_by_column]
    return StringIndexerModel.from_arrays_of_labels(
        labels, list(values_by_column), output_cols, "keep"
    )


def _sample_and_partition(
    flows: DataFrame, rows: int, params: ForestParams
) -> DataFrame:
    """Sample, partition and sort flows by content hash, since each tree samples rows by position.

    Duplicates are salted with a sequence number first to avoid partition skew. Large inputs are also sorted
    by similarity, so adjacent rows update the same histograms and keep them in the CPU cache.
    """
    sample_size = min(rows, params.max_training_rows or rows)
    columns = [*FEATURES, "attack_cat"]
    clamped = (
        (
            f"greatest(least({name}, {_LARGEST_FEATURE}), -{_LARGEST_FEATURE}) AS {name}"
            if FLOW[name] == "double"
            else name
        )
        for name in columns
    )
    partitioned = (
        flows.selectExpr(*clamped)
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(1, least(copies, {_ROWS_PER_FLOW}))) AS copy"
        )
        .selectExpr("*", f"(copies - copy) DIV {_ROWS_PER_FLOW} + 1 AS weight")
        .withColumn("draw", xxhash64(*columns, "copy"))
        .filter(pmod("draw", lit(rows)) < sample_size)
        .repartition(params.tasks_for(sample_size), "draw")
    )
    if sample_size <= _FEW_ROWS:
        return partitioned.sortWithinPartitions("draw")
    return (
        partitioned.withColumn("kind", split_codegen(_similarity_sort_key()))
        .sortWithinPartitions("kind", "draw")
        .drop("kind")
    )


def _similarity_sort_key() -> Column:
    """Build a sort key from the class, categories and numeric magnitudes, so similar flows share a prefix."""
    magnitudes = (
        expr(f"floor(log10(abs(double({name})) + 1))") for name in NUMERIC_FEATURES
    )
    return concat_ws(",", "attack_cat", *CATEGORICAL_FEATURES, *magnitudes)


def _grow(examples: DataFrame, params: ForestParams) -> RandomForestClassificationModel:
    classifier = RandomForestClassifier(
        labelCol="attack_cat_index",
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
        maxMemoryInMB=params.histogram_megabytes,
    )
    return classifier.fit(examples)

"""Frequency-ordered indexing of categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    when,
)

from flowsieve.functions.flows import numeric_features
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.operators.ranking import with_row_number
from flowsieve.operators.topic_health import sightings
from flowsieve.schemas import CATEGORICAL_FEATURES
from flowsieve.session import checkpoint

MAX_VOCABULARY = 1_000_000


def _unpivot_categories(
    flows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return flows.unpivot(list(keep), list(columns), "column_name", "category")


def _count_categories(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _unpivot_categories(flows, columns)
        .groupBy("column_name", "category")
        .agg(count("*").alias("flows"))
    )


def _frequency_order() -> list[Column]:
    return [desc("flows"), asc("category")]


def collect_vocabulary(
    flows: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values to the driver, in ``index_categories`` order."""
    counts = (
        _count_categories(flows, columns)
        .filter(col("category").isNotNull())
        .take(MAX_VOCABULARY + 1)
    )
    if len(counts) > MAX_VOCABULARY:
        raise ValueError(
            f"{', '.join(columns)} have over {MAX_VOCABULARY} values, too many for a model to carry."
        )
    counts.sort(key=lambda row: (-row.flows, row.category))
    return {
        name: [row.category for row in counts if row.column_name == name]
        for name in columns
    }


def index_categories(
    flows: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties in code point order.

    The last index of every column belongs to a null category. That row holds the column's null
    count, and its index is also used for unseen values.
    """
    null_rows = flows.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    counts = (
        _unpivot_categories(flows, columns)
        .withColumn("flows", lit(1))
        .union(null_rows)
        .groupBy("column_name", "category")
        .agg(F.sum("flows").alias("flows"))
    )
    order_by = [col("category").isNull(), *_frequency_order()]
    return with_row_number(
        counts, "category_index", order_by, ["column_name"], first=0
    ).selectExpr("column_name", "int(category_index)", "category", "flows")


def with_category_indices(flows: DataFrame, category_index: DataFrame) -> DataFrame:
    """Add ``<column>_index`` for each categorical feature, or null if the value is not in the index.

    Columns with too many values to broadcast use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    for name in CATEGORICAL_FEATURES:
        lookup = category_index.filter(col("column_name") == name)
        lookup = lookup.selectExpr(
            f"category AS {name}", f"category_index AS {name}_index"
        )
        flows = flows.join(broadcast_if_small(lookup), name, "left")
    return flows


def with_feature_array(flows: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``features``: the numeric features followed by category indices fitted on ``training``."""
    category_index = checkpoint(index_categories(training))
    null_rows = category_index.filter(col("category").isNull()).select(
        "column_name", "category_index"
    )
    fallback_indices = dict(null_rows.collect())
    indices = (
        coalesce(f"{name}_index", lit(fallback_indices[name]))
        for name in CATEGORICAL_FEATURES
    )
    features = concat(numeric_features(), array(*indices).cast("array<double>"))
    return with_category_indices(flows, category_index).select(
        *flows.columns, features.alias("features")
    )


def compare_label_indices(flows: DataFrame, label_map: DataFrame) -> DataFrame:
    """Index the attack categories of training flows and compare them with a deployed label map."""
    new_labels = (
        index_categories(flows, ["attack_cat"])
        .filter(col("category").isNotNull())
        .selectExpr(
            "category AS threat_label", "flows", "bigint(category_index) AS new_index"
        )
    )
    old_labels = label_map.selectExpr("threat_label", "label_index AS old_index")
    status = (
        when(col("old_index").isNull(), "added")
        .when(col("new_index").isNull(), "dropped")
        .when(col("old_index") == col("new_index"), "same")
        .otherwise("moved")
    )
    return (
        new_labels.join(old_labels, "threat_label", "full")
        .fillna({"flows": 0})
        .select(
            "threat_label", "flows", "old_index", "new_index", status.alias("status")
        )
    )


def find_unseen_values(
    live: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's values that appear in decoded messages but not in the training flows."""
    live_by_category = _unpivot_categories(live, columns, keep=["msg_time"]).groupBy(
        "column_name", "category"
    )
    training_categories = _unpivot_categories(training, columns).distinct()
    return live_by_category.agg(*sightings()).join(
        training_categories, ["column_name", "category"], "left_anti"
    )

"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    rint,
    signum,
    sort_array,
    struct,
    when,
)

from flowsieve.operators.joins import broadcast_if_small
from flowsieve.operators.ranking import with_running_total
from flowsieve.session import checkpoint

_BUCKETS_PER_LOG_UNIT = 64
# Exceeds -log(smallest positive double), so every nonzero magnitude maps to a positive bucket.
_LOG_SHIFT = 750


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles, at rank ``ceil(percent * n / 100)`` of each group's ``n`` values.

    Returns the group columns and ``percentiles``, an array in ascending order of percent. Null
    values are ignored, and groups containing only nulls are omitted.

    The input is scanned twice with no global sort: a logarithmic histogram locates the narrow
    bucket containing each target rank, and only that bucket's distinct values are ranked.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*group_cols).alias("key"),
        col(value_col).alias("value"),
        _histogram_bucket(col(value_col)).alias("cell"),
    )
    target_buckets = broadcast_if_small(checkpoint(_locate_positions(values, percents)))
    candidates = values.join(target_buckets, ["key", "cell"]).groupBy(
        "key", "percent", "wanted", "value"
    )
    ranked = with_running_total(
        candidates.count(),
        "through",
        col("count"),
        order=["value"],
        group=["key", "percent"],
    )
    return (
        ranked.filter(_contains_target_rank())
        .groupBy("key")
        .agg(sort_array(collect_list("value")).alias("percentiles"))
        .select("key.*", "percentiles")
    )


def _histogram_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket. All doubles fit in under 200,000 buckets."""
    magnitude = rint((log(F.abs(value)) + _LOG_SHIFT) * _BUCKETS_PER_LOG_UNIT)
    return when(value == 0, 0.0).otherwise(signum(value) * magnitude)


def _locate_positions(values: DataFrame, percents: Sequence[int]) -> DataFrame:
    """For each group and percentile, find the target value's bucket and its rank within that bucket."""
    group_window = Window.partitionBy("key")
    return (
        values.groupBy("key", "cell")
        .count()
        .withColumn("through", F.sum("count").over(group_window.orderBy("cell")))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("wanted", expr("greatest((percent * total + 99) div 100, 1)"))
        .filter(_contains_target_rank())
        .selectExpr("key", "cell", "percent", "wanted - (through - count) AS wanted")
    )


def _contains_target_rank() -> Column:
    return col("wanted").between(col("through") - col("count") + 1, col("through"))

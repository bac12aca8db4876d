"""Single-pass approximate aggregations with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flowsieve.functions.flows import finite_or_null

TRAFFIC_MEASURES = ("dur", "sbytes", "dbytes", "rate")

# Pre-merge sketches into this many buckets so that no task reads a sketch from every input split.
_MERGE_BUCKETS = 256


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find heavy hitters: values that account for at least ``share`` of a column's non-null rows.

    Returns the column, ``estimate`` (its row count, with error below ``share / 4`` of the total) and
    the exact ``total``. Includes every heavy hitter and no value with a frequency below ``share / 2``.
    """
    # The sketch's error is at most 3.5 / slots of the total, with 4 slots per 3 tracked items.
    max_items_tracked = math.ceil(11 / share)
    top_k = math.ceil(2 / share)
    partial_sketches_df = (
        df.filter(col(column).isNotNull())
        .withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("_lane")
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Without a grouping key, Spark would try to merge an empty partition and fail.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF(column, "estimate", "total")
        .filter(col("estimate") >= 0.75 * share * col("total"))
    )


def traffic_percentiles(flows: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each traffic measure per threat label.

    Non-finite values are ignored. Each estimate is an input value with relative rank error at most ``1 / accuracy``.
    """
    agg_exprs = []
    for measure in TRAFFIC_MEASURES:
        value = finite_or_null(col(measure))
        estimates = percentile_approx(value, [0.5, 0.95, 0.99], accuracy)
        agg_exprs.append(
            struct(count(value).alias("flows"), estimates.alias("p")).alias(measure)
        )
    return (
        flows.groupBy("threat_label")
        .agg(*agg_exprs)
        .unpivot("threat_label", list(TRAFFIC_MEASURES), "measure", "summary")
        .select("threat_label", "measure", "summary.*")
        .filter(col("flows") > 0)
        .selectExpr(
            "threat_label",
            "measure",
            "flows",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
        )
    )


def distinct_log_ids(
    flows: DataFrame, window_days: int = 7, precision: int = 14
) -> DataFrame:
    """Count events per day and estimate distinct log ids for each day and its trailing window.

    Builds one HyperLogLog sketch per day and merges the daily sketches for each window. The default
    precision has a standard error of 0.8%.
    """
    # Hash the ids first: the sketch ignores empty strings, which are valid log ids.
    log_id_hash = when(col("log_id").isNotNull(), xxhash64("log_id"))
    daily_df = flows.groupBy(col("ingestion_time").cast("date").alias("day")).agg(
        count("*").alias("events"), hll_sketch_agg(log_id_hash, precision).alias("ids")
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn("days_later", explode(lit(list(range(window_days)))))
        .groupBy(date_add("day", col("days_later")).alias("traffic_day"))
        .agg(
            F.max(when(is_same_day, col("events"))).alias("events"),
            F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("day_ids"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("week_ids"),
        )
        .filter(col("events").isNotNull())
    )

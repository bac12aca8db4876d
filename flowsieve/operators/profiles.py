"""Profile numeric features per attack category and measure drift between training and live data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    log,
    posexplode,
    sequence,
    size,
    stddev_samp,
)

from flowsieve.functions.expressions import count_true, lookup_by_index
from flowsieve.functions.flows import finite_or_null, numeric_features
from flowsieve.operators.quantiles import exact_percentiles
from flowsieve.schemas import NUMERIC_FEATURES
from flowsieve.session import checkpoint

DECILES = tuple(range(10, 100, 10))


def _explode_features(flows: DataFrame, *id_cols: Column | str) -> DataFrame:
    return flows.select(
        *id_cols, posexplode(numeric_features()).alias("feature", "value")
    )


def _feature_name() -> Column:
    return lookup_by_index(NUMERIC_FEATURES, col("feature")).alias("feature_name")


def feature_profile(flows: DataFrame) -> DataFrame:
    """Compute summary statistics per numeric feature and attack category, counting non-finite values as missing."""
    statistics = {
        "present": count("value"),
        "missing": count("*") - count("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": avg("value"),
        "stddev_value": stddev_samp("value"),
    }
    return (
        _explode_features(flows, "attack_cat")
        .withColumn("value", finite_or_null(col("value")))
        .groupBy("attack_cat", "feature")
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
        .select("attack_cat", _feature_name(), *statistics)
    )


def population_stability_index(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Measure each feature's drift using the population stability index (PSI).

    Both inputs must have every numeric feature. Bin edges are the baseline's distinct deciles, and
    each bin count is smoothed by adding 0.5 to keep the logarithm finite for empty bins. A PSI above
    0.25 is a common threshold for retraining. Returns no rows if either input is empty.
    """
    deciles = exact_percentiles(
        _explode_features(baseline), ["feature"], "value", DECILES
    )
    bin_edges = checkpoint(
        deciles.select("feature", array_distinct("percentiles").alias("cuts"))
    )
    bin_index = count_true(get("cuts", i) < col("value") for i in range(len(DECILES)))
    binned = (
        _explode_features(baseline, lit(False).alias("is_live"))
        .union(_explode_features(live, lit(True)))
        # Safe to broadcast: one row per feature, each with at most nine bin edges.
        .join(broadcast(bin_edges), "feature")
        .select("feature", bin_index.alias("bin"), "is_live")
    )
    all_bins = bin_edges.select(
        "feature", explode(sequence(lit(0), size("cuts"))), lit(None)
    )
    counts = (
        binned.union(all_bins)
        .groupBy("feature", "bin")
        .agg(
            count_if(~col("is_live")).alias("baseline"),
            count_if("is_live").alias("live"),
        )
    )

    def bin_share(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy("feature")
        )

    psi_term = (bin_share("live") - bin_share("baseline")) * log(
        bin_share("live") / bin_share("baseline")
    )
    return (
        counts.withColumn("shift", psi_term)
        .groupBy("feature")
        .agg(
            F.sum("baseline").alias("baseline_rows"),
            F.sum("live").alias("live_rows"),
            count("*").cast("int").alias("bins"),
            F.sum("shift").alias("psi"),
        )
        .filter(col("live_rows") > 0)
        .select(_feature_name(), "baseline_rows", "live_rows", "bins", "psi")
    )

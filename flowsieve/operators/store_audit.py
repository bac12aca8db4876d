"""Data quality checks for the normal and harmful stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from flowsieve.functions.verdicts import is_alert_pending, severity_of

# Records with the same log id are duplicates of one flow if they match on these columns.
FLOW_IDENTITY = ("id", "proto", "sbytes", "dbytes")


def union_stores(normal_df: DataFrame, harmful_df: DataFrame) -> DataFrame:
    """Union both stores, adding a leading ``store_name`` column."""
    return normal_df.selectExpr("'normal' AS store_name", "*").unionByName(
        harmful_df.selectExpr("'harmful' AS store_name", "*")
    )


def store_summary(flows: DataFrame) -> DataFrame:
    """Return a single-row summary of a store's size, freshness and pending alerts."""
    return flows.agg(
        count("*").alias("row_count"),
        count_distinct("log_id").alias("distinct_log_ids"),
        count_if(is_alert_pending()).alias("pending_alerts"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
    )


def row_struct(columns: Iterable[str]) -> Column:
    """Pack columns into a ``row`` struct for use as a null-safe join key."""
    return struct(*columns).alias("row")


def with_previous_row_counts(compacted_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Add ``copies``, the number of times each row occurred in the store before compaction."""
    union_df = compacted_df.withColumn("is_former", lit(False)).unionByName(
        old_df.withColumn("is_former", lit(True))
    )
    counts_df = union_df.groupBy(*compacted_df.columns).agg(
        count_if("is_former").alias("copies"),
        count_if(~col("is_former")).cast("int").alias("kept"),
    )
    return counts_df.select(
        *compacted_df.columns,
        explode(array_repeat("copies", col("kept"))).alias("copies"),
    )


def find_severity_changes(flows: DataFrame) -> DataFrame:
    """Recompute severity and return the changed flows, with the previous value as ``old_severity``."""
    return (
        flows.withColumn("old_severity", col("severity"))
        .withColumn("severity", severity_of(col("threat_label")))
        .filter(~col("severity").eqNullSafe(col("old_severity")))
    )


def find_log_id_collisions(harmful_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Find log ids for which an upsert would overwrite one harmful flow with a different one.

    ``arrivals_df`` holds labelled flows that are about to be merged; replayed rows are deduplicated.
    """
    columns = ["log_id", *FLOW_IDENTITY, "ingestion_time"]
    incoming_df = (
        arrivals_df.filter(col("is_harmful") & col("log_id").isNotNull())
        .select("arrival_no", *columns)
        .distinct()
    )
    return (
        harmful_df.select(*columns, lit(True).alias("is_stored"))
        .union(incoming_df.select(*columns, lit(False)))
        .groupBy("log_id")
        .agg(
            count("*").alias("versions"),
            count_distinct(struct(*FLOW_IDENTITY)).alias("distinct_flows"),
            bool_or("is_stored").alias("is_stored"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
        .filter(col("distinct_flows") > 1)
    )


def find_store_conflicts(normal_df: DataFrame, harmful_df: DataFrame) -> DataFrame:
    """Find harmful flows that were also classified as normal, and report the latest verdict."""
    normal_stats_df = normal_df.groupBy("log_id", "id").agg(
        count("*").alias("normal_rows"),
        F.max("ingestion_time").alias("last_normal_time"),
    )
    return harmful_df.join(normal_stats_df, ["log_id", "id"]).selectExpr(
        "log_id",
        "id",
        "threat_label",
        "severity",
        "alerted",
        "ingestion_time AS harmful_time",
        "normal_rows",
        "last_normal_time",
        "if(last_normal_time > ingestion_time, 'normal', 'harmful') AS latest_verdict",
    )

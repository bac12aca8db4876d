"""Map predicted class indices to threat labels and determine each flow's target store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, when

from flowsieve.functions.expressions import lookup_by_key
from flowsieve.functions.times import truncate_to_millis, epoch_micros, parse_instant
from flowsieve.functions.verdicts import UNKNOWN, verdict_columns
from flowsieve.schemas import OK

MAX_INLINE_LABELS = 500


def with_verdict(predictions: DataFrame, label_map: DataFrame) -> DataFrame:
    """Add ``threat_label``, its derived columns and ``is_mapped`` to a batch or streaming DataFrame.

    Predictions missing from the label map are labeled ``UNKNOWN`` and treated as harmful. A small map
    is inlined as a literal, since a join on a few unevenly distributed keys would be heavily skewed.
    """
    entries = label_map.select("label_index", "threat_label").take(
        MAX_INLINE_LABELS + 1
    )
    if len(entries) <= MAX_INLINE_LABELS:
        label = lookup_by_key(dict(entries), col("prediction"), "map<bigint,string>")
        labeled = predictions.withColumn("threat_label", label)
    else:
        lookup = label_map.selectExpr("label_index AS prediction", "threat_label")
        labeled = predictions.join(lookup, "prediction", "left")
    return (
        labeled.withColumn("is_mapped", col("threat_label").isNotNull())
        .fillna({"threat_label": UNKNOWN})
        .withColumns(verdict_columns())
    )


def label_arrivals(predictions: DataFrame, label_map: DataFrame) -> DataFrame:
    """Deduplicate predictions from replayed batches and add the verdict columns.

    Replayed rows are exact duplicates. Deduplicating on all columns preserves predicate pushdown.
    """
    return with_verdict(predictions.distinct(), label_map)


def arrival_version() -> Column:
    """Return the upsert version that lets a later arrival replace an earlier one with the same log id."""
    return array("arrival_no")


def message_version() -> Column:
    """Return the upsert version for flows read directly from the topic: time, then partition, then offset."""
    return array(epoch_micros(col("ingestion_time")), "msg_partition", "msg_offset")


def routing_counts(predictions: DataFrame, label_map: DataFrame) -> DataFrame:
    """Count flows routed to each store, unmapped flows and replayed rows per micro-batch."""
    arrivals = predictions.groupBy("arrival_no", "batch_id", "prediction").count()
    return (
        with_verdict(arrivals, label_map)
        .groupBy("batch_id")
        .agg(
            count_if(~col("is_harmful")).alias("normal_count"),
            count_if("is_harmful").alias("harmful_count"),
            count_if(~col("is_mapped")).alias("unmapped_count"),
            F.sum(col("count") - 1).alias("replayed_rows"),
        )
    )


def with_mapping_status(flows: DataFrame) -> DataFrame:
    """Add ``producer_time`` and a ``status`` indicating whether a search index would accept the flow.

    The status is ``no_id`` if the log id is null, ``bad_date`` if the producer timestamp is present
    but cannot be parsed, and ``ok`` otherwise.
    """
    has_invalid_date = (
        col("producer_timestamp").isNotNull() & col("producer_time").isNull()
    )
    status = (
        when(col("log_id").isNull(), "no_id")
        .when(has_invalid_date, "bad_date")
        .otherwise(OK)
    )
    return (
        flows.withColumn("producer_time", parse_instant("producer_timestamp"))
        .withColumn("producer_time", truncate_to_millis(col("producer_time")))
        .withColumn("status", status)
    )

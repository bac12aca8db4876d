"""Batch ingestion of existing stores, capture files and retained topic messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flowsieve.model.registry import ModelRegistry
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.captures import parse_lines
from flowsieve.operators.messages import decode, scorable, find_unscorable_messages
from flowsieve.schemas import (
    FEATURES,
    LINE_ID,
    MESSAGE_FIELDS,
    MESSAGE_ID,
    OK,
    REQUIRED_FEATURES,
    conform_to_schema,
)
from flowsieve.sources.files import Folder
from flowsieve.sources.stores import CaptureTable
from flowsieve.sources.tables import BatchTable

logger = logging.getLogger(__name__)


def import_store(location: str, store: BatchTable) -> None:
    """Initialize a store from external Parquet data. This is irreversible, so validate the path and schema first."""
    if not Folder(store.spark, location).exists():
        raise FileNotFoundError(f"There is nothing to adopt at {location}")
    conform_to_schema(store.spark.read.parquet(location), store.schema)
    store.adopt(location)


def load_captures(lines: DataFrame, captures: CaptureTable) -> int:
    """Parse the lines that are not loaded yet, quarantining invalid ones. Return the number of rows appended."""
    parsed = parse_lines(captures.lacking(lines, LINE_ID))
    invalid_line_text = when(col("status") != OK, col("line_text"))
    return captures.append(parsed.withColumn("line_text", invalid_line_text))


def quarantine_messages(messages: DataFrame, quarantine: BatchTable) -> dict[str, int]:
    """Quarantine each unscorable message once. Return the table's row counts by reason."""
    quarantine.append_new(
        find_unscorable_messages(decode(messages, ["proto", *REQUIRED_FEATURES])),
        MESSAGE_ID,
    )
    counts_by_reason = dict(quarantine.read().groupBy("reason").count().collect())
    logger.info("Quarantined messages: %s", counts_by_reason)
    return counts_by_reason


def backfill_scores(
    messages: DataFrame, registry: ModelRegistry, scores: BatchTable
) -> int:
    """Score all scorable messages with the saved model, overwriting existing scores. Return the row count."""
    fields = [
        name for name in MESSAGE_FIELDS if name in FEATURES or name in scores.schema
    ]
    flows = decode(repartition_to_cores(messages, MESSAGE_ID), fields)
    return scores.replace(registry.load().score(scorable(flows)))

"""Maintenance jobs for the flow stores."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowsieve.deployment import Deployment
from flowsieve.functions.times import timestamp_literal
from flowsieve.functions.verdicts import is_alert_pending
from flowsieve.operators.store_audit import find_severity_changes, row_struct
from flowsieve.session import checkpoint
from flowsieve.sources.stores import HarmfulStore, NormalStore
from flowsieve.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

# A keyed table is fully rewritten once this many incremental compactions must be merged on read.
MAX_COMPACTIONS = 24


class CompactionReport(NamedTuple):
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_normal_store(store: NormalStore, whole: bool = False) -> CompactionReport:
    """Compact the store's small batch files and drop exact duplicate rows.

    Previously compacted data is only rewritten if ``whole`` is set. Readers see the old
    files until the new ones are complete, and the stream can append concurrently.
    """
    before = store.snapshot()
    compacted = before._replace(batches=())

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.select(*store.schema).distinct()

    def deduplicate_against_compacted(df: DataFrame) -> DataFrame:
        # Duplicates have the same ingestion time, so only read that time range of the compacted data.
        start, end = df.agg(F.min("ingestion_time"), F.max("ingestion_time")).first()
        in_range = store.read(compacted).filter(
            col("ingestion_time").between(
                timestamp_literal(start), timestamp_literal(end)
            )
        )
        deduplicated = deduplicate(df).select(row_struct(store.schema))
        existing = in_range.select(row_struct(store.schema)).distinct()
        return deduplicated.join(existing, "row", "left_anti").select("row.*")

    old_rows = store.read(before)
    if whole:
        store.rewrite(deduplicate)
    else:
        store.fold(deduplicate_against_compacted if compacted.writes else deduplicate)
    new_rows = store.read()
    report = CompactionReport(
        len(old_rows.inputFiles()),
        old_rows.count(),
        len(new_rows.inputFiles()),
        new_rows.count(),
    )
    logger.info("Compacted the normal store: %s", report)
    return report


def compact_all(deployment: Deployment, whole: bool = False) -> CompactionReport:
    """Compact every table that accumulates small batches, and return the report for the normal store."""
    for table in deployment.tables():
        if table is deployment.normal or not table.snapshot().additions:
            continue
        if whole or (
            isinstance(table, KeyedTable)
            and len(table.snapshot().folded) >= MAX_COMPACTIONS
        ):
            table.rewrite()
        else:
            table.fold()
    return compact_normal_store(deployment.normal, whole)


def obsolete_paths(deployment: Deployment) -> list[str]:
    """List the files that compaction has superseded and that no incremental job's bookmark references."""
    snapshots = [
        snapshot
        for bookmark in deployment.bookmarks()
        for snapshot in bookmark.read().values()
    ]
    referenced_writes = {write for snapshot in snapshots for write in snapshot.writes}
    return [
        path
        for table in deployment.tables()
        for path in table.obsolete_paths(referenced_writes)
    ]


def regrade(store: HarmfulStore) -> DataFrame:
    """Recompute the severity of stored documents using the current rule, and return those that changed."""
    changed = checkpoint(find_severity_changes(store.scan()))
    if not changed.isEmpty():
        store.revise(changed)
    return changed.select(
        "log_id",
        "ingestion_time",
        "threat_label",
        "old_severity",
        col("severity").alias("new_severity"),
        is_alert_pending().alias("becomes_pending"),
    )

"""Keep the reporting table in sync with the flow stores, and summarize it."""

from __future__ import annotations

import functools
import logging
import operator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flowsieve.deployment import Deployment
from flowsieve.functions.times import hour_start, timestamp_isin, timestamp_literal
from flowsieve.operators.rollup import (
    hourly_totals,
    key_violation_reason,
    filter_valid_keys,
    threat_summary,
)
from flowsieve.schemas import ROLLUP_KEY
from flowsieve.session import checkpoint
from flowsieve.sources.files import write_file
from flowsieve.sources.tables import Snapshot

logger = logging.getLogger(__name__)

# Static lines of the text report.
REPORT_HEADING = "=== THREAT SUMMARY (last 24h) ==="
NO_DATA_LINE = "  No rollup data yet."

MAX_TIME_RANGES = 100

_HOUR = timedelta(hours=1)


class RollupReport(NamedTuple):
    rows_written: int
    groups_set_aside: int


def get_store_snapshots(deployment: Deployment) -> dict[str, Snapshot]:
    """Return the current snapshots of both stores. A missing store is treated as empty; other errors propagate."""
    stores = {"normal": deployment.normal, "harmful": deployment.harmful}
    for name, store in stores.items():
        if not store.exists():
            logger.warning(
                "There is no %s store at %s; it counts as empty.",
                name,
                store.folder.path,
            )
    return {name: store.snapshot() for name, store in stores.items()}


def read_stored_flows(
    deployment: Deployment, snapshots: dict[str, Snapshot] | None = None
) -> DataFrame:
    """Return the union of the normal and harmful stores."""
    snapshots = snapshots or get_store_snapshots(deployment)
    return deployment.normal.read(snapshots["normal"]).union(
        deployment.harmful.read(snapshots["harmful"])
    )


def refresh_rollup(deployment: Deployment, harmful_only: bool = False) -> RollupReport:
    """Rebuild the reporting table from the full history. Leave it unchanged if there are no flows."""
    deployment.rollup.create()
    snapshots = get_store_snapshots(deployment) | (
        {"normal": Snapshot()} if harmful_only else {}
    )
    totals = checkpoint(hourly_totals(read_stored_flows(deployment, snapshots)))
    if totals.isEmpty():
        logger.info("Both stores are empty; the reporting table is unchanged.")
        return RollupReport(0, 0)
    rejected_count = deployment.rejected_groups.replace(
        totals.filter(key_violation_reason().isNotNull())
    )
    report = RollupReport(
        deployment.rollup.replace(filter_valid_keys(totals)), rejected_count
    )
    deployment.bookmark("rollup").save(snapshots)
    logger.info("Refreshed the reporting table: %s", report)
    return report


def refresh_changed_hours(deployment: Deployment) -> list[datetime]:
    """Recompute only the hours affected by writes to the stores since the last refresh.

    Returns those hours. The bookmark is saved last, so the next run retries a failed refresh.
    """
    deployment.rollup.create()
    bookmark = deployment.bookmark("rollup")
    snapshots = get_store_snapshots(deployment)
    hours = _find_changed_hours(deployment, bookmark.read(), snapshots)
    if hours:
        is_changed_hour = timestamp_isin("rollup_hour", hours)
        normal = deployment.normal.read_days(
            {hour.date() for hour in hours}, snapshots["normal"]
        )
        flows = normal.union(deployment.harmful.read(snapshots["harmful"])).filter(
            _build_time_range_filter(hours)
        )
        totals = checkpoint(hourly_totals(flows).filter(is_changed_hour))
        # A group that is now empty is upserted with zero events, which deletes it.
        existing_keys = (
            deployment.rollup.read().filter(is_changed_hour).select(*ROLLUP_KEY)
        )
        changes = filter_valid_keys(totals).join(
            existing_keys, list(ROLLUP_KEY), "full"
        )
        deployment.rollup.upsert(changes.fillna({"total_events": 0}))
        rejected = totals.filter(key_violation_reason().isNotNull())
        deployment.rejected_groups.rewrite(
            lambda groups: groups.filter(~is_changed_hour).union(rejected)
        )
    bookmark.save(snapshots)
    logger.info("Refreshed %d hours of the reporting table.", len(hours))
    return hours


def _find_changed_hours(
    deployment: Deployment, previous: dict[str, Snapshot], current: dict[str, Snapshot]
) -> list[datetime]:
    """Return the hours with inserted, updated or deleted rows. Safe to collect: a year has under 9,000 hours."""
    hours = set()
    for name, store in (("normal", deployment.normal), ("harmful", deployment.harmful)):
        if previous[name].writes != current[name].writes:
            changed = store.changed(
                previous[name],
                current[name],
                hour_start("ingestion_time").alias("hour"),
            )
            hours.update(hour for (hour,) in changed.dropna().collect())
    return sorted(hours)


def _build_time_range_filter(hours: list[datetime]) -> Column:
    """Cover the sorted hours with a bounded number of literal time ranges, for Parquet predicate pushdown."""
    gap_indices = sorted(range(1, len(hours)), key=lambda i: hours[i - 1] - hours[i])[
        : MAX_TIME_RANGES - 1
    ]
    split_indices = sorted(i for i in gap_indices if hours[i] - hours[i - 1] > _HOUR)
    timestamp = col("ingestion_time")
    range_filters = (
        (timestamp >= timestamp_literal(hours[start]))
        & (timestamp < timestamp_literal(hours[end - 1] + _HOUR))
        for start, end in zip(
            [0, *split_indices], [*split_indices, len(hours)], strict=True
        )
    )
    return functools.reduce(operator.or_, range_filters)


def write_threat_report(
    deployment: Deployment, as_of: datetime, path: str, incremental: bool = False
) -> DataFrame:
    """Refresh the reporting table, then write and return event counts per threat for the last 24 hours."""
    if incremental:
        refresh_changed_hours(deployment)
    else:
        refresh_rollup(deployment)
    summary = threat_summary(deployment.rollup.read(), as_of)
    lines = [
        line for _, line in sorted(summary.select("position", "summary_line").collect())
    ]
    write_file(
        deployment.spark,
        path,
        "\n".join([REPORT_HEADING, *(lines or [NO_DATA_LINE]), ""]),
    )
    return summary

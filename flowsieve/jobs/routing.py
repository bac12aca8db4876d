"""Route classified flows to the normal or harmful store based on their verdict."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from flowsieve.deployment import Deployment
from flowsieve.operators.labeling import arrival_version
from flowsieve.operators.versions import row_hash
from flowsieve.schemas import ARRIVAL, STORED_FLOW
from flowsieve.session import cached, run_in_parallel
from flowsieve.streaming.runner import get_stream_id

logger = logging.getLogger(__name__)


class RoutingCounts(NamedTuple):
    normal: int
    harmful: int
    without_id: int
    """Number of harmful flows rejected for a missing log id. Included in ``harmful``."""


def _is_normal() -> Column:
    return ~col("is_harmful")


def _is_harmful_with_id() -> Column:
    return col("is_harmful") & col("log_id").isNotNull()


def _is_harmful_without_id() -> Column:
    return col("is_harmful") & col("log_id").isNull()


def routing_aggregates() -> list[Column]:
    """Return the aggregate expressions for the fields of ``RoutingCounts``."""
    conditions = (_is_normal(), col("is_harmful"), _is_harmful_without_id())
    return [
        count_if(cond).alias(name)
        for cond, name in zip(conditions, RoutingCounts._fields, strict=True)
    ]


def _get_missing_id_flows(flows: DataFrame) -> DataFrame:
    return flows.filter(_is_harmful_without_id()).withColumn("status", lit("no_id"))


def _fingerprint_and_count(flows: DataFrame) -> tuple[str, RoutingCounts]:
    """Return a content-based batch name, used to detect replays, and the routing counts."""
    digest, *counts = flows.agg(F.sum(row_hash(flows)), *routing_aggregates()).first()
    return f"load_{digest}", RoutingCounts(*counts)


def route_batch(
    deployment: Deployment,
    flows: DataFrame,
    order: Column,
    batch: str,
    counts: RoutingCounts | None = None,
) -> RoutingCounts:
    """Write one micro-batch. Writes are keyed by batch name, so a replay skips those already committed."""
    counts = counts or RoutingCounts(*flows.agg(*routing_aggregates()).first())
    keyed_count = counts.harmful - counts.without_id
    writes = (
        (
            counts.normal,
            lambda: deployment.normal.append(flows.filter(_is_normal()), batch),
        ),
        (
            keyed_count,
            lambda: deployment.harmful.upsert(
                flows.filter(_is_harmful_with_id()), order, batch, get_stream_id(batch)
            ),
        ),
        (
            counts.without_id,
            lambda: deployment.rejected_flows.append(
                _get_missing_id_flows(flows), batch
            ),
        ),
    )
    run_in_parallel(
        deployment.spark,
        lambda write: write(),
        [write for row_count, write in writes if row_count],
    )
    logger.info("Routed batch %s: %s", batch, counts)
    return counts


def append_normal(deployment: Deployment, arrivals: DataFrame) -> int:
    """Append the normal arrivals that are not yet in the store, and return their count.

    Replayed batches are detected by name. The store also tracks arrival numbers, so batches may overlap.
    """
    with cached(arrivals.filter(_is_normal()).select(*ARRIVAL, *STORED_FLOW)) as normal:
        batch, counts = _fingerprint_and_count(normal)
        if not counts.normal or deployment.normal.has_batch(batch):
            return 0
        return deployment.normal.append(deployment.normal.unseen(normal), batch)


def upsert_harmful(deployment: Deployment, arrivals: DataFrame) -> DataFrame:
    """Upsert harmful arrivals into the harmful store. The latest arrival per log id overwrites any stored row.

    Returns each ``log_id`` that was written, with ``inserted`` or ``replaced`` as ``merge_action``.
    Replaying an already merged batch upserts nothing, so it cannot revert later updates.
    """
    deployment.harmful.create()
    before = deployment.harmful.snapshot()
    with cached(
        arrivals.filter("is_harmful").select(*ARRIVAL, *STORED_FLOW)
    ) as harmful:
        batch, counts = _fingerprint_and_count(harmful)
        if counts.without_id:
            deployment.rejected_flows.append_new(
                _get_missing_id_flows(harmful), ARRIVAL
            )
        has_keys = counts.harmful > counts.without_id
        written = has_keys and deployment.harmful.upsert(
            harmful.filter(_is_harmful_with_id()), arrival_version(), batch
        )
    merged = (
        deployment.harmful.read_batch(batch) if written else deployment.harmful.load([])
    )
    existing = deployment.harmful.read(before).select(
        "log_id", lit("replaced").alias("merge_action")
    )
    return (
        merged.select("log_id")
        .join(existing, "log_id", "left")
        .fillna({"merge_action": "inserted"})
    )

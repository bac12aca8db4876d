"""Write harmful flows to the search index that backs the threat dashboard."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from flowsieve.deployment import Deployment
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.operators.labeling import arrival_version, with_mapping_status
from flowsieve.schemas import ARRIVAL, OK, STORED_FLOW, conform_to_schema
from flowsieve.session import cached, checkpoint

logger = logging.getLogger(__name__)


class IndexReport(NamedTuple):
    indexed: int
    bad_dates: int
    """Number of indexed documents whose unparseable producer timestamp was set to null."""


def index_arrivals(deployment: Deployment, arrivals: DataFrame) -> DataFrame:
    """Index the harmful arrivals that match the document mapping, and write the rest to ``rejected_flows``.

    Returns all harmful arrivals with ``producer_time`` and ``status``. Fails if a mapped column is missing.
    """
    validated = checkpoint(
        with_mapping_status(
            conform_to_schema(arrivals, ARRIVAL | STORED_FLOW).filter("is_harmful")
        )
    )
    deployment.documents.upsert(
        _to_documents(validated.filter(col("status") == OK)), arrival_version()
    )
    deployment.rejected_flows.append_new(validated.filter(col("status") != OK), ARRIVAL)
    return validated


def sync_index(deployment: Deployment) -> IndexReport:
    """Index the documents of the harmful store that are new or have changed since the last run.

    The index syncs from the store rather than the stream, so it picks up alert and severity updates,
    and an index outage never blocks the classifier. An unparseable producer timestamp is indexed as null,
    so that no stale document stays searchable, and the flow is recorded in ``rejected_flows``.
    """
    bookmark = deployment.bookmark("index")
    current = deployment.harmful.snapshot()
    previous = bookmark.read()["harmful"]
    if previous.writes == current.writes:
        return IndexReport(0, 0)
    changed = deployment.harmful.read(current)
    if previous.writes:
        changed_ids = checkpoint(
            deployment.harmful.changed(previous, current, col("log_id")).toDF("log_id")
        )
        changed = changed.join(broadcast_if_small(changed_ids), "log_id", "left_semi")
    is_invalid = col("status") != OK
    with cached(with_mapping_status(changed)) as validated:
        report = IndexReport(*validated.agg(count("*"), count_if(is_invalid)).first())
        if report.indexed:
            deployment.documents.upsert(_to_documents(validated))
        if report.bad_dates:
            deployment.rejected_flows.append_new(
                validated.filter(is_invalid), ["log_id", "ingestion_time"]
            )
    bookmark.save({"harmful": current})
    logger.info("Synchronized the search index: %s", report)
    return report


def import_index(deployment: Deployment) -> int:
    """Copy the indexed documents into the harmful store. Classified flows take precedence over them."""
    return deployment.harmful.append(
        deployment.documents.read().dropDuplicates(["log_id"])
    )


def _to_documents(validated: DataFrame) -> DataFrame:
    return validated.withColumn("producer_timestamp", col("producer_time"))

"""Publish capture files to the flow topic."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from flowsieve.operators.captures import filter_valid_flows, to_messages, with_row_index
from flowsieve.schemas import LINE_ID
from flowsieve.session import materialize_as_parquet
from flowsieve.sources.files import Folder
from flowsieve.sources.topics import Topic

logger = logging.getLogger(__name__)

# Each chunk is a Spark job, so cap the count: a very large pass reports progress about every 1%.
MAX_CHUNKS = 100


class PublishProgress(NamedTuple):
    sent: int
    """Number of messages sent so far, across all passes."""
    total: int
    """Number of flows in the captures, which equals the number of messages per pass."""


def publish(
    lines: DataFrame,
    topic: Topic,
    report_every: int | None = None,
    status: Folder | None = None,
) -> PublishProgress:
    """Publish each valid capture line once, keyed by its position in its file and timestamped at send time.

    With ``report_every``, messages are sent in chunks of roughly that size, and progress is logged
    after each chunk. The latest version in ``status`` records the same progress and the run's outcome.
    """
    return _publish_flows(lines, topic, [None], report_every, status)


def publish_passes(
    lines: DataFrame,
    topic: Topic,
    pass_times: Iterable[datetime],
    report_every: int | None = None,
    status: Folder | None = None,
) -> PublishProgress:
    """Publish the captures once per entry in ``pass_times``, using that second in keys and producer timestamps."""
    return _publish_flows(
        lines, topic, _validate_pass_times(pass_times), report_every, status
    )


def _validate_pass_times(pass_times: Iterable[datetime]) -> Iterator[datetime]:
    previous = None
    for current in (pass_time.replace(microsecond=0) for pass_time in pass_times):
        if previous is not None and current <= previous:
            raise ValueError(
                "Each pass needs a later second than the last, or their keys collide."
            )
        yield (previous := current)


def _split_into_chunks(
    lines: DataFrame, chunk_size: int | None
) -> tuple[list[DataFrame], int]:
    """Parse the captures once. Return the indexed flows in chunks of about ``chunk_size``, and the total flow count."""
    num_chunks = (
        min(max(math.ceil(lines.count() / chunk_size), 1), MAX_CHUNKS)
        if chunk_size
        else 1
    )
    chunked = filter_valid_flows(lines).withColumn(
        "instalment", pmod(F.hash(*LINE_ID), num_chunks)
    )
    flows = materialize_as_parquet(
        chunked, partition_by=["instalment"] if num_chunks > 1 else []
    )
    indexed = with_row_index(flows)
    return [
        indexed.filter(col("instalment") == chunk_id) for chunk_id in range(num_chunks)
    ], flows.count()


def _publish_flows(
    lines: DataFrame,
    topic: Topic,
    pass_times: Iterable[datetime | None],
    report_every: int | None,
    status: Folder | None,
) -> PublishProgress:
    sent = total = 0

    def report_progress(state: str, error: str | None = None) -> None:
        logger.info(
            "Publishing is %s: %d messages sent, %d per pass.", state, sent, total
        )
        if status:
            status.publish_next_version(
                {"state": state, "sent": sent, "total": total, "error": error}
            )

    try:
        chunks, total = _split_into_chunks(lines, report_every)
        report_progress("running")
        for pass_no, pass_time in enumerate(pass_times, start=1):
            for chunk in chunks:
                sent += topic.publish(to_messages(chunk, pass_time, pass_no))
                report_progress("running")
    except Exception as error:
        report_progress("failed", str(error))
        raise
    report_progress("finished")
    return PublishProgress(sent, total)


def wall_clock_seconds() -> Iterator[datetime]:
    """Yield the current UTC time, at most once per second."""
    while True:
        yield datetime.now(timezone.utc)
        time.sleep(1)

"""Generate alert messages for pending harmful documents.

Messages go to an outbox table that a mailer consumes. The outbox is written before documents are
marked as alerted, so a crash between the two writes neither loses nor duplicates an alert.
Pending documents are kept in a backlog that each poll updates incrementally, so the cost of a poll
scales with the backlog and new traffic rather than the full history.
"""

from __future__ import annotations

import itertools
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from flowsieve.functions.alerts import alert_columns, has_header_injection
from flowsieve.functions.verdicts import ALERT_SEVERITY, is_alert_pending
from flowsieve.operators.deliveries import with_delivery_time
from flowsieve.operators.joins import semi_join
from flowsieve.operators.ranking import with_global_row_number
from flowsieve.operators.versions import VERSION, drop_superseded
from flowsieve.session import cached, checkpoint
from flowsieve.sources.files import find_last_sequence_number
from flowsieve.sources.stores import HarmfulStore, Outbox
from flowsieve.sources.tables import Snapshot

logger = logging.getLogger(__name__)

POLL_SIZE = 50
POLL_INTERVAL_SECONDS = 30

_OLDEST_FIRST = ("ingestion_time", "log_id")


@dataclass(frozen=True)
class AlertService:
    """Generates alerts for documents of exactly one severity. Without a recipient, messages are only logged."""

    store: HarmfulStore
    outbox: Outbox
    severity: str = ALERT_SEVERITY
    poll_size: int = POLL_SIZE
    recipient: str | None = None
    alert_replacements: bool = False
    """Whether to alert again when an already alerted document is replaced. If false, alert once per log id."""

    def poll(self, whole_backlog: bool = False) -> int:
        """Alert on the oldest ``poll_size`` pending documents, or the whole backlog. Return the alert count."""
        if not self.store.exists():
            logger.info("There is no harmful store yet, and so nothing to alert.")
            return 0
        pending = self.backlog()
        if pending.isEmpty():
            return 0
        before = self.outbox.snapshot()
        alert_count = self.write_messages(pending, whole_backlog)
        messages = self.outbox.load(self.outbox.snapshot().writes - before.writes)
        self.store.revise(
            self._noting(pending, messages)
            .filter("has_message")
            .withColumn("alerted", lit(True))
        )
        logger.info("Processed %d alerts.", alert_count)
        return alert_count

    def serve(
        self,
        interval_seconds: float = POLL_INTERVAL_SECONDS,
        cycles: int | None = None,
        whole_backlog: bool = False,
    ) -> None:
        """Poll in a loop, indefinitely by default. Alerts from a failed cycle are retried in the next."""
        for cycle in itertools.islice(itertools.count(), cycles):
            if cycle:
                time.sleep(interval_seconds)
            try:
                self.poll(whole_backlog)
            except Exception:
                logger.exception("The poll failed; its alerts stay pending.")

    def pending(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the documents with a pending alert, using a full scan of the store."""
        return self.store.scan(snapshot).filter(is_alert_pending(self.severity))

    def backlog(self) -> DataFrame:
        """Update and return the backlog of pending documents. ``has_message`` flags those already in the outbox."""
        backlog = self.outbox.backlog(self.severity)
        bookmark = self.outbox.bookmark(self.severity)
        previous = bookmark.read()
        current = {"store": self.store.snapshot(), "outbox": self.outbox.snapshot()}
        if previous == current:
            return backlog.read()
        changes = self.store.load(current["store"].writes - previous["store"].writes)
        if previous["store"].base == current["store"].base:
            incoming = self.store.current(
                changes.filter(is_alert_pending(self.severity)), current["store"]
            )
            existing = drop_superseded(
                backlog.read(), changes, self.store.key, loses_ties=True
            )
        else:
            incoming = self.pending(current["store"])
            existing = backlog.load([])
        existing = self._noting(
            existing,
            self.outbox.load(current["outbox"].writes - previous["outbox"].writes),
        )
        with cached(incoming.withColumn("has_message", lit(False))) as incoming:
            if current["outbox"].writes and not incoming.isEmpty():
                incoming = self._noting(
                    incoming,
                    semi_join(incoming, self.outbox.scan(current["outbox"]), self._key),
                )
            backlog.replace(existing.unionByName(incoming).hint("rebalance"))
        bookmark.save(current)
        return backlog.read()

    def write_messages(self, backlog: DataFrame, whole_backlog: bool = False) -> int:
        """Append messages to the outbox, oldest first, continuing from its last position and poll number.

        With ``whole_backlog``, all messages are numbered and written in parallel rather than poll by poll.
        """
        sendable = self._sendable(backlog.filter(~col("has_message")))
        if whole_backlog:
            numbered = with_global_row_number(sendable, "position", _OLDEST_FIRST)
        else:
            oldest = sendable.orderBy(*_OLDEST_FIRST).limit(self.poll_size)
            numbered = oldest.withColumn(
                "position", row_number().over(Window.orderBy(*_OLDEST_FIRST))
            )
        last_cycle = find_last_sequence_number(
            lambda cycle: self.outbox.has_batch(f"cycle-{cycle}")
        )
        last_batch = self.outbox.read_batch(f"cycle-{last_cycle}")
        last_position, last_poll = (
            last_batch.agg(F.max("position"), F.max("poll_no")).first()
            if last_cycle
            else (0, 0)
        )
        sequence_columns = {
            "position": col("position").cast("bigint") + last_position,
            "poll_no": expr(f"(position - 1) div {self.poll_size} + 1") + last_poll,
            "arrival_no": lit(None),
        }
        messages = numbered.withColumns(
            sequence_columns | alert_columns(self.recipient)
        )
        return self.outbox.append(messages, f"cycle-{last_cycle + 1}")

    @property
    def _key(self) -> list[str]:
        return ["log_id", VERSION] if self.alert_replacements else ["log_id"]

    def _noting(self, documents: DataFrame, messages: DataFrame) -> DataFrame:
        """Set ``has_message`` on the documents that have a match in ``messages``."""
        message_keys = messages.select(
            *self._key, lit(True).alias("is_told")
        ).distinct()
        has_message = col("has_message") | col("is_told").isNotNull()
        return (
            documents.join(message_keys, self._key, "left")
            .withColumn("has_message", has_message)
            .drop("is_told")
        )

    def _sendable(self, documents: DataFrame) -> DataFrame:
        """Filter out unsendable documents before the oldest are selected, so they cannot block the queue."""
        if not self.recipient:
            return documents
        if unsendable_count := documents.filter(has_header_injection()).count():
            logger.error(
                "%d alerts cannot be mailed and stay pending.", unsendable_count
            )
        return documents.filter(~has_header_injection())


def mark_delivered(store: HarmfulStore, attempts: DataFrame) -> DataFrame:
    """Set ``alerted`` on documents that have a successful delivery in the delivery log.

    Returns the documents whose alert was delivered, with ``delivered_at`` and ``newly_marked``.
    """
    documents = store.scan()
    delivered = checkpoint(
        with_delivery_time(documents, attempts)
        .filter(col("delivered_at").isNotNull())
        .selectExpr("log_id", "delivered_at", "NOT alerted AS newly_marked")
    )
    updates = documents.filter(~col("alerted")).join(
        delivered.filter("newly_marked"), "log_id", "left_semi"
    )
    store.revise(updates.withColumn("alerted", lit(True)))
    return delivered

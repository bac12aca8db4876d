"""Run routing, alerting and the rollup sequentially against the same harmful store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from flowsieve.deployment import Deployment
from flowsieve.jobs.alerting import AlertService
from flowsieve.jobs.reporting import refresh_rollup
from flowsieve.streaming.classifier import start_router
from flowsieve.streaming.runner import StreamConfig


class CatchUpReport(NamedTuple):
    alerts_before: int
    alerts_after: int
    rollup_rows: int


def catch_up(
    deployment: Deployment,
    arrivals: DataFrame,
    recipient: str | None = None,
    harmful_only: bool = False,
) -> CatchUpReport:
    """Alert on the backlog, route all available arrivals, alert again and refresh the reporting table.

    Alerting runs first so that no pending document is overwritten before its alert. A replacement is
    a separate flow and gets its own alert. Reruns create no duplicates and preserve ``alerted`` flags.
    With ``harmful_only``, the reporting table excludes the normal store.
    """
    service = AlertService(
        deployment.harmful,
        deployment.outbox,
        recipient=recipient,
        alert_replacements=True,
    )
    alerts_before = service.poll(whole_backlog=True)
    start_router(
        deployment,
        arrivals,
        StreamConfig.until_caught_up(deployment.checkpoint("router")),
    ).awaitTermination()
    return CatchUpReport(
        alerts_before,
        service.poll(whole_backlog=True),
        refresh_rollup(deployment, harmful_only).rows_written,
    )

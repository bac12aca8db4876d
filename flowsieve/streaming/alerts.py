"""Generate alerts from a stream and monitor whether they are delivered on time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.alerts import alert_columns, is_delivered
from flowsieve.functions.times import interval, timestamp_literal
from flowsieve.functions.verdicts import ALERT_SEVERITY
from flowsieve.operators.joins import anti_join
from flowsieve.operators.ranking import latest_per_key, with_running_total
from flowsieve.sources.tables import BatchTable
from flowsieve.streaming.runner import StreamConfig

ALERT_DEADLINE = timedelta(minutes=5)

_TRACKED_FLOW_SCHEMA = {
    "log_id": "string",
    "ingestion_time": "timestamp_ntz",
    "deadline": "timestamp_ntz",
    "threat_label": "string",
}
_TRACKING_EVENT_SCHEMA = _TRACKED_FLOW_SCHEMA | {
    "attempt_id": "bigint",
    "attempted_at": "timestamp_ntz",
    "delivered": "boolean",
}
# A failed attempt has weight 1, so one successful delivery outweighs any realistic number of failures.
_DELIVERY_WEIGHT = 10**15


def start_alert_outbox(
    arrivals: DataFrame,
    read_attempts: Callable[[], DataFrame] | None,
    outbox: BatchTable,
    run: StreamConfig,
    severity: str = ALERT_SEVERITY,
    recipient: str | None = None,
) -> StreamingQuery:
    """Write an alert to the outbox for each log id's first arrival with the given severity.

    Ids marked as delivered in the delivery log are skipped; ``read_attempts`` reloads that log for each
    batch. Alerts are deduplicated against the outbox itself, so deduplication survives the loss of the
    checkpoint and the polling service can take over.
    """
    message_columns = alert_columns(recipient) | {
        "position": lit(None),
        "poll_no": lit(None),
    }

    def get_first_arrivals(flows: DataFrame) -> DataFrame:
        return latest_per_key(flows, ["log_id"], -col("arrival_no"))

    def write_alerts(flows: DataFrame, batch_name: str) -> None:
        new_flows = outbox.lacking(flows, ["log_id"])
        if read_attempts:
            new_flows = anti_join(
                new_flows, read_attempts().filter(is_delivered()), ["log_id"]
            )
        outbox.append(new_flows.withColumns(message_columns), batch_name)

    should_alert = (col("severity") == severity) & col("log_id").isNotNull()
    return run.for_each_batch(
        arrivals.filter(should_alert), write_alerts, prepare=get_first_arrivals
    )


class OverdueAlerts:
    """High-severity flows with no alert delivered between their ingestion time and a deadline.

    A stateless stream appends high-severity flows and all delivery attempts to one event log. Either input
    may lag by any amount, since ``read`` evaluates deadlines from the log and nothing is emitted on a timer.
    """

    def __init__(
        self, spark: SparkSession, path: str, deadline: timedelta = ALERT_DEADLINE
    ) -> None:
        self.table = BatchTable(spark, path, _TRACKING_EVENT_SCHEMA)
        self.deadline = deadline

    def start(
        self, harmful_flows: DataFrame, attempts: DataFrame, run: StreamConfig
    ) -> StreamingQuery:
        tracked_flows = (
            harmful_flows.filter(col("severity") == ALERT_SEVERITY)
            .withColumn("deadline", col("ingestion_time") + interval(self.deadline))
            .select(*_TRACKED_FLOW_SCHEMA)
        )
        attempt_events = attempts.select(
            "log_id", "attempt_id", "attempted_at", is_delivered().alias("delivered")
        )
        return run.for_each_batch(
            tracked_flows.unionByName(attempt_events, allowMissingColumns=True),
            self.table.append,
        )

    def read(
        self, as_of: datetime | None = None, since: datetime = datetime.min
    ) -> DataFrame:
        """Return the flows ingested at or after ``since`` that have no on-time delivery.

        With ``as_of``, only flows whose deadline is before that time are included.

        Flows and attempts are never joined. They are unioned into one timeline per log id, and a flow's
        attempts are the difference between the running totals at its deadline and its ingestion time. The
        timeline is split into even ranges, so a hot key takes linear work spread across many tasks.
        """
        events = self.table.read()
        flows = (
            events.filter(col("ingestion_time") >= timestamp_literal(since))
            .select(*_TRACKED_FLOW_SCHEMA)
            .distinct()
        )
        if as_of is not None:
            flows = flows.filter(col("deadline") < timestamp_literal(as_of))
        weight = (
            when(col("delivered"), _DELIVERY_WEIGHT).otherwise(1).cast("decimal(27)")
        )
        attempts = events.filter(
            col("attempted_at") >= timestamp_literal(since)
        ).distinct()
        boundaries = flows.selectExpr(
            "*",
            "stack(2, ingestion_time, -1, deadline, 1) AS (at, side)",
            "0 AS weight",
        )
        attempts = attempts.withColumns(
            {"at": col("attempted_at"), "side": lit(0), "weight": weight}
        )
        timeline = boundaries.unionByName(attempts, allowMissingColumns=True)
        return (
            with_running_total(
                timeline, "total", col("weight"), ["log_id", "at", "side", "attempt_id"]
            )
            .filter("side != 0")
            .groupBy(*_TRACKED_FLOW_SCHEMA)
            .agg(F.sum(col("side") * col("total")).alias("weight"))
            .filter(col("weight") < _DELIVERY_WEIGHT)
            .select(
                *_TRACKED_FLOW_SCHEMA,
                col("weight").cast("bigint").alias("failed_attempts"),
            )
        )

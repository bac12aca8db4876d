"""Commands that run streaming jobs. Each resumes from its own checkpoint and logs per-trigger progress."""

from __future__ import annotations

import functools
from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsieve.cli.options import (
    DATA_OPTION,
    RECIPIENT_OPTION,
    SEVERITY_OPTION,
    CommandRegistry,
    Handler,
    Option,
    attempts_option,
    option,
    flag_option,
)
from flowsieve.deployment import Deployment
from flowsieve.jobs.catch_up import catch_up
from flowsieve.operators.labeling import with_verdict
from flowsieve.schemas import ALERT_ATTEMPT, MESSAGE
from flowsieve.sources.inputs import read_table, stream_table
from flowsieve.sources.parquet import read_parquet, stream_parquet
from flowsieve.streaming.aggregates import start_hourly_rollup
from flowsieve.streaming.alerts import start_alert_outbox
from flowsieve.streaming.classifier import (
    stream_classified_arrivals,
    start_classifier,
    start_router,
)
from flowsieve.streaming.intake import start_archiver, start_retry_filter
from flowsieve.streaming.progress import ProgressLog
from flowsieve.streaming.runner import TRIGGER_SECONDS, StreamConfig

StreamStarter = Callable[[Deployment, Namespace, StreamConfig], StreamingQuery]

commands = CommandRegistry()

_DISTINCT_MESSAGES = "distinct_messages"
_TRIGGER_OPTIONS = (
    option(
        "--interval", "seconds between triggers", type=float, default=TRIGGER_SECONDS
    ),
    flag_option("--once", "process what has arrived and stop"),
)
_FROM_EARLIEST_OPTION = flag_option(
    "--from-earliest", "at the very first start, also read what the topic already holds"
)
_STATE_TTL_OPTION = option(
    "--forget-after-hours",
    "bound the state by forgetting rows read this long ago",
    type=float,
)


def _get_progress_log(site: Deployment, stream_name: str) -> ProgressLog:
    return ProgressLog(site.spark, site.path(f"progress/{stream_name}"))


def _stream_command(name: str, *options: Option) -> Callable[[StreamStarter], Handler]:
    """Register a command that starts the decorated streaming query and logs progress until it terminates."""

    def decorator(start_query: StreamStarter) -> Handler:
        def handler(site: Deployment, args: Namespace) -> None:
            ttl_hours = getattr(args, "forget_after_hours", None)
            run = StreamConfig(
                site.checkpoint(name),
                trigger_seconds=None if args.once else args.interval,
                forget_after=None if ttl_hours is None else timedelta(hours=ttl_hours),
            )
            _get_progress_log(site, name).follow(start_query(site, args, run))

        handler.__doc__ = start_query.__doc__
        return commands.add(name, *options, *_TRIGGER_OPTIONS)(handler)

    return decorator


def _read_topic_stream(
    site: Deployment, args: Namespace, run: StreamConfig
) -> DataFrame:
    return site.topic.stream(run.checkpoint, from_latest=not args.from_earliest)


@_stream_command(
    "classifier",
    _FROM_EARLIEST_OPTION,
    flag_option("--after-retry-filter", "read what retry-filter has kept"),
)
def classifier(site: Deployment, args: Namespace, run: StreamConfig) -> StreamingQuery:
    """Decode, clean and classify the topic's messages, and route each flow to its store."""
    if args.after_retry_filter:
        return start_classifier(
            site,
            stream_parquet(site.spark, site.path(_DISTINCT_MESSAGES), MESSAGE),
            run,
        )
    return start_classifier(site, _read_topic_stream(site, args, run), run)


@_stream_command("retry-filter", _FROM_EARLIEST_OPTION, _STATE_TTL_OPTION)
def retry_filter(
    site: Deployment, args: Namespace, run: StreamConfig
) -> StreamingQuery:
    """Copy the topic's messages, dropping duplicates caused by publisher retries."""
    return start_retry_filter(
        _read_topic_stream(site, args, run), site.path(_DISTINCT_MESSAGES), run
    )


@_stream_command("archiver", _FROM_EARLIEST_OPTION)
def archiver(site: Deployment, args: Namespace, run: StreamConfig) -> StreamingQuery:
    """Archive every message with its decoded fields beyond the topic's retention period."""
    return start_archiver(
        _read_topic_stream(site, args, run), site.path("archive"), run
    )


def _read_predictions(site: Deployment, args: Namespace) -> DataFrame:
    predictions = stream_table(site.spark, args.data, "predicted_flows")
    return with_verdict(predictions, read_table(site.spark, args.data, "label_map"))


@_stream_command("router", DATA_OPTION, _STATE_TTL_OPTION)
def router(site: Deployment, args: Namespace, run: StreamConfig) -> StreamingQuery:
    """Stream the externally populated predicted_flows table, and route each flow to its store."""
    return start_router(site, _read_predictions(site, args), run)


@commands.add("catch-up", DATA_OPTION, RECIPIENT_OPTION)
def route_alert_and_roll_up(site: Deployment, args: Namespace) -> None:
    """Process pending alerts, route new predicted_flows rows, process alerts again and refresh the rollup."""
    print(catch_up(site, _read_predictions(site, args), args.recipient))


@_stream_command("live-rollup", _STATE_TTL_OPTION)
def live_rollup(site: Deployment, args: Namespace, run: StreamConfig) -> StreamingQuery:
    """Update the rollup table from the classifier stream, as an alternative to the batch rollup command."""
    return start_hourly_rollup(stream_classified_arrivals(site), site.rollup, run)


@_stream_command(
    "live-alerts", attempts_option(required=False), SEVERITY_OPTION, RECIPIENT_OPTION
)
def live_alerts(site: Deployment, args: Namespace, run: StreamConfig) -> StreamingQuery:
    """Consume the classifier stream and write one alert per log id to the outbox."""
    read_attempts = (
        functools.partial(read_parquet, site.spark, args.attempts, ALERT_ATTEMPT)
        if args.attempts
        else None
    )
    return start_alert_outbox(
        stream_classified_arrivals(site),
        read_attempts,
        site.outbox,
        run,
        args.severity,
        args.recipient,
    )


@_stream_command("harmful-share", _STATE_TTL_OPTION)
def harmful_share(
    site: Deployment, args: Namespace, run: StreamConfig
) -> StreamingQuery:
    """Consume the classifier stream and compute the share of harmful flows per ten-minute window."""
    return site.harmful_share.start(stream_classified_arrivals(site), run)


@_stream_command("attack-bursts")
def attack_bursts(
    site: Deployment, args: Namespace, run: StreamConfig
) -> StreamingQuery:
    """Consume the classifier stream and sessionize harmful flows of the same type into incidents."""
    return site.attack_bursts.start(
        stream_classified_arrivals(site).filter("is_harmful"), run
    )


@_stream_command("overdue-alerts", attempts_option(required=True))
def overdue_alerts(
    site: Deployment, args: Namespace, run: StreamConfig
) -> StreamingQuery:
    """Consume the classifier stream and the delivery log, and record which alerts were delivered on time."""
    attempts = stream_parquet(site.spark, args.attempts, ALERT_ATTEMPT)
    return site.overdue_alerts.start(stream_classified_arrivals(site), attempts, run)


@commands.add(
    "progress", option("stream", "the command that runs the stream, such as classifier")
)
def progress(site: Deployment, args: Namespace) -> None:
    """Show row count, throughput, duration and backlog for a stream's latest triggers."""
    _get_progress_log(site, args.stream).report().orderBy(
        "started_at", ascending=False
    ).show(truncate=False)

"""Check that streaming queries are independent of micro-batch boundaries and recover after a restart."""

from __future__ import annotations

import dataclasses
import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from flowsieve import schemas
from flowsieve.jobs.catch_up import catch_up
from flowsieve.operators.labeling import with_verdict
from flowsieve.plans import streams as plans
from flowsieve.sources.inputs import read_table
from flowsieve.sources.topics import FolderFeed
from flowsieve.streaming.aggregates import start_hourly_rollup
from flowsieve.streaming.alerts import start_alert_outbox
from flowsieve.streaming.classifier import (
    start_classifier,
    start_router,
    verdicts_with_storage_status,
)
from flowsieve.streaming.intake import start_archiver, start_retry_filter
from flowsieve.streaming.progress import ProgressLog
from flowsieve.streaming.runner import StreamConfig
from tests.builders import (
    LABEL_MAP,
    at,
    make_attempt,
    create_dataframe,
    harmful,
    make_message,
    make_payload,
    predicted,
    make_separable_flow,
    values,
)
from tests.faults import fail_once


@pytest.fixture
def run(site):
    return StreamConfig.until_caught_up(site.checkpoint("test"))


@pytest.fixture
def stream_of(site, run):
    """Provide a function that appends rows to the feed for their schema and returns its streaming DataFrame."""

    def append_and_stream(schema, *rows):
        feed = FolderFeed(site.spark, site.path(f"feeds/{next(iter(schema))}"), schema)
        if rows:
            feed.deliver(create_dataframe(site.spark, rows, schema))
        return feed.stream(run.checkpoint)

    return append_and_stream


@pytest.fixture
def arrivals(spark, stream_of):
    label_map_df = create_dataframe(spark, LABEL_MAP, schemas.LABEL_MAP)
    return lambda *predictions: with_verdict(
        stream_of(schemas.PREDICTED_FLOW, *predictions), label_map_df
    )


def sent(offset, category, log_id, **overrides):
    return make_message(
        offset,
        make_payload(make_separable_flow(category, id=offset), log_id=log_id),
        **overrides,
    )


def test_classifier_routes_each_message_exactly_once_after_failure(
    site, model, run, stream_of, monkeypatch
):
    def classify(*messages):
        start_classifier(
            site, stream_of(schemas.MESSAGE, *messages), run
        ).awaitTermination()

    site.models.save(model)
    classify(
        sent(0, "Normal", "a"),
        sent(1, "DoS", "a", msg_time=at(hours=1)),
        sent(2, "DoS", "b"),
    )
    fail_once(monkeypatch, site.harmful, "upsert")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        late = sent(4, "Fuzzers", "a")
        newer = sent(5, "Fuzzers", "b")
        no_id = sent(6, "DoS", None)
        classify(sent(3, "Normal", None), late, newer, no_id, make_message(7, "{}"))
    # Deploy a model with different labels. The retried batch must keep its original predictions.
    site.models.save(dataclasses.replace(model, labels=("Worms", "Normal", "Normal")))
    classify(sent(8, "Normal", "c"))

    assert (
        site.normal.read().dtypes
        == site.harmful.read().dtypes
        == list(schemas.STORED_FLOW.items())
    )
    assert values(site.normal.read(), "id") == [0, 3]
    assert values(site.harmful.read(), "log_id", "id", "threat_label") == [
        ("a", 1, "DoS"),
        ("b", 5, "Fuzzers"),
        ("c", 8, "Worms"),
    ]
    assert values(site.rejected_flows.read(), "id", "status") == [(6, "no_id")]
    assert values(site.quarantine.read(), "msg_offset", "reason", "msg_value") == [
        (7, "no_proto", "{}")
    ]
    assert values(verdicts_with_storage_status(site).filter("NOT is_stored"), "id") == [
        2,
        4,
        6,
    ]
    assert values(site.verdicts.read().filter("model_version = 2"), "id") == [8]


def test_router_ignores_replays_and_recovers_from_failure(
    site, run, arrivals, monkeypatch
):
    def route(*predictions):
        start_router(site, arrivals(*predictions), run).awaitTermination()

    first_batch = [predicted(1, "Normal"), predicted(9, "DoS", log_id="a")]
    fail_once(monkeypatch, site.harmful, "upsert")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        route(*first_batch)
    assert values(site.normal.read(), "id") == [1]
    route(*first_batch, predicted(2, "Normal"), predicted(3, "Worms", log_id="a"))
    assert values(site.normal.read(), "id") == [1, 2]
    assert values(site.harmful.read(), "id") == [9]
    assert not site.rejected_flows.exists()


@pytest.mark.parametrize("forget_after", [None, timedelta(hours=1)])
def test_rollup_counts_late_and_replayed_flows_once(site, run, arrivals, forget_after):
    early_flow = predicted(1, "DoS", dur=1.0)
    later_flow = predicted(2, "DoS", ingestion_time=at(days=90))
    run = dataclasses.replace(run, forget_after=forget_after)
    for batch in (
        [early_flow, early_flow, later_flow],
        [early_flow, predicted(3, "DoS", dur=3.0)],
    ):
        start_hourly_rollup(arrivals(*batch), site.rollup, run).awaitTermination()
    totals = values(site.rollup.read(), "rollup_hour", "total_events", "avg_duration")
    assert totals == [(at(), 2, 2.0), (at(days=90), 1, 1.0)]


def test_late_flow_updates_all_ten_sliding_windows(site, run, arrivals):
    for flow in (
        predicted(1, "Normal", ingestion_time=at(minutes=9)),
        predicted(2, "DoS"),
    ):
        site.harmful_share.start(arrivals(flow), run).awaitTermination()
    shares = [
        row.harmful_share
        for row in site.harmful_share.read().orderBy("window_start").collect()
    ]
    assert shares == [1.0] * 9 + [0.5] + [0.0] * 9


def test_late_flow_merges_adjacent_bursts(site, run, stream_of):
    def ingest_and_read_bursts(*minutes):
        flows = (
            harmful(str(minute), ingestion_time=at(minutes=minute))
            for minute in minutes
        )
        site.attack_bursts.start(
            stream_of(schemas.STORED_FLOW, *flows), run
        ).awaitTermination()
        return values(site.attack_bursts.read(), "burst_start", "flows")

    assert ingest_and_read_bursts(1, 11, 16.01) == [
        (at(minutes=1), 1),
        (at(minutes=11), 1),
        (at(minutes=16.01), 1),
    ]
    assert ingest_and_read_bursts(6) == [(at(minutes=1), 3), (at(minutes=16.01), 1)]


@pytest.mark.parametrize("forget_after", [None, timedelta(hours=1)])
def test_overdue_alerts_handle_flows_and_attempts_in_either_order(
    site, run, stream_of, forget_after
):
    overdue_alerts = site.overdue_alerts

    def ingest_and_read_overdue(flows, attempts):
        streams = stream_of(schemas.STORED_FLOW, *flows), stream_of(
            schemas.ALERT_ATTEMPT, *attempts
        )
        overdue_alerts.start(
            *streams, dataclasses.replace(run, forget_after=forget_after)
        ).awaitTermination()
        return values(overdue_alerts.read(), "log_id", "failed_attempts")

    failure = make_attempt(1, "missed", "failed")
    assert ingest_and_read_overdue(
        [harmful("flow first")], [failure, make_attempt(2, "log first", "sent")]
    ) == [("flow first", 0)]
    later_attempts = [
        failure,
        make_attempt(3, "flow first", "sent", at(minutes=5)),
        make_attempt(4, "missed", "sent", at(minutes=5.01)),
    ]
    assert ingest_and_read_overdue(
        [harmful("log first"), harmful("missed")], later_attempts
    ) == [("missed", 1)]
    assert overdue_alerts.read(as_of=at(minutes=4)).isEmpty()


def test_overdue_alerts_avoid_join_explosion_on_hot_key(site, run, stream_of):
    flows = [harmful("0", ingestion_time=at(seconds=second)) for second in range(300)]
    failures = [
        make_attempt(second, "0", "failed", at(seconds=second)) for second in range(300)
    ]
    attempts_df = stream_of(
        schemas.ALERT_ATTEMPT, *failures, make_attempt(300, "0", "sent", at(seconds=9))
    )
    site.overdue_alerts.start(
        stream_of(schemas.STORED_FLOW, *flows, harmful(None)), attempts_df, run
    ).awaitTermination()
    assert site.overdue_alerts.table.read().count() == 602
    assert values(site.overdue_alerts.read(), "failed_attempts") == list(range(291))


def test_alert_stream_loses_no_messages_and_skips_alerts_sent_after_start(
    spark, site, run, arrivals
):
    attempt_feed = FolderFeed(spark, site.path("attempts"), schemas.ALERT_ATTEMPT)
    # Simulate email header injection in the second flow's alert subject.
    label = when(col("arrival_no") == 2, "DoS\nBcc: someone@example.org").otherwise(
        col("threat_label")
    )
    oversized_flow = predicted(1, "DoS", service="x" * (1 << 20))
    flows_df = arrivals(oversized_flow, predicted(2, "DoS")).withColumn(
        "threat_label", label
    )
    live_config = dataclasses.replace(run, trigger_seconds=0.1)
    query = start_alert_outbox(
        flows_df,
        attempt_feed.read,
        site.outbox,
        live_config,
        recipient="soc@example.org",
    )
    try:
        query.processAllAvailable()
        attempt_feed.deliver(
            create_dataframe(
                spark, [make_attempt(1, "3", "sent")], schemas.ALERT_ATTEMPT
            )
        )
        arrivals(
            predicted(3, "DoS"), predicted(4, "DoS"), predicted(5, "DoS", log_id="1")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(site.outbox.read(), "arrival_no", "delivery") == [
        (1, "queue"),
        (2, "log"),
        (4, "queue"),
    ]


def test_catch_up_alerts_on_updated_flow_and_replay_preserves_alerted_flag(
    site, arrivals
):
    site.harmful.upsert(
        create_dataframe(site.spark, [harmful("a")], schemas.STORED_FLOW)
    )
    updated_flow = predicted(1, "Worms", log_id="a")
    assert catch_up(site, arrivals(updated_flow)) == (1, 1, 1)
    # Simulate the router stopping before it commits the batch to its checkpoint.
    for commit_file in Path(site.checkpoint("router"), "commits").iterdir():
        commit_file.unlink()
    assert catch_up(site, arrivals(updated_flow)) == (0, 0, 1)
    assert values(site.harmful.read(), "threat_label", "alerted") == [("Worms", True)]


def test_retries_are_deduplicated_across_restarts(spark, site, run, stream_of):
    for messages in (
        [make_message(0, "a"), make_message(1, "a", msg_key="0")],
        [make_message(2, "a", msg_key="0"), make_message(3, "b")],
    ):
        start_retry_filter(
            stream_of(schemas.MESSAGE, *messages), site.path("kept"), run
        ).awaitTermination()
    assert values(spark.read.parquet(site.path("kept")), "msg_value") == ["a", "b"]


def test_from_latest_skips_only_messages_before_first_start(spark, site, run):
    for offset in range(3):
        site.topic.deliver(
            create_dataframe(spark, [make_message(offset, None)], schemas.MESSAGE)
        )
        start_archiver(
            site.topic.stream(run.checkpoint, from_latest=True), site.path("copy"), run
        ).awaitTermination()
    assert values(spark.read.parquet(site.path("copy")), "msg_offset") == [1, 2]


def test_messages_are_deduplicated_by_key_and_value(spark, odd_dir):
    columns = ("msg_key", "msg_value", "msg_partition", "msg_offset", "msg_time")
    messages = set(values(read_table(spark, odd_dir, "flow_messages"), *columns))
    deduplicated = values(plans.stream_drop_retries(spark, odd_dir), *columns)
    assert set(deduplicated) <= messages
    assert (
        len(deduplicated)
        == len({row[:2] for row in deduplicated})
        == len({row[:2] for row in messages})
        < len(messages)
    )


def test_backlog_decreases_by_input_rows_per_trigger(
    spark, odd_dir, model, monkeypatch
):
    monkeypatch.setattr(plans, "fit", lambda _: model)
    expected_backlog = read_table(spark, odd_dir, "flow_messages").count()
    triggers = (
        plans.stream_progress_report(spark, odd_dir, files_per_trigger=2)
        .orderBy("batch_id")
        .collect()
    )
    assert {trigger.stream_name for trigger in triggers} == {"classifier"}
    assert len(triggers) > 1
    for trigger in triggers:
        expected_backlog -= trigger.input_rows
        assert trigger.backlog_rows == expected_backlog
        assert trigger.rows_per_second == pytest.approx(
            trigger.input_rows / trigger.duration_seconds
        )
    assert expected_backlog == 0


def test_kafka_backlog_is_computed_from_reported_offsets(spark, tmp_path):
    # Synthetic progress event in the format Spark emits for a Kafka source.
    offsets = {
        "endOffset": {"flows": {"0": 10, "1": 20}},
        "latestOffset": {"flows": {"0": 15, "1": 22}},
    }
    event = {
        "timestamp": "2025-03-09T02:30:00.000Z",
        "durationMs": {"triggerExecution": 12_000},
        "sources": [offsets],
    }
    Path(tmp_path, "events.json").write_text(json.dumps(event))
    report_df = ProgressLog(spark, tmp_path).report()
    assert values(report_df, "started_at", "backlog_rows", "keeps_pace") == [
        (at(hours=2.5), 7, False)
    ]


def test_starting_stream_leaves_session_config_unchanged(spark, site, run, stream_of):
    original_conf, batch_names = spark.conf.getAll, []
    messages_df = stream_of(schemas.MESSAGE, make_message(0, None))
    run.for_each_batch(
        messages_df.filter(col("msg_offset") > 0),
        lambda _, name: batch_names.append(name),
    ).awaitTermination()
    assert (spark.conf.getAll, batch_names) == (original_conf, [])

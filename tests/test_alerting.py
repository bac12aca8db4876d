"""Tests that the alert service alerts on every pending flow exactly once."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array

from flowsieve.jobs.alerting import AlertService, mark_delivered
from flowsieve.schemas import ALERT_ATTEMPT, STORED_FLOW
from tests.builders import at, make_attempt, create_dataframe, harmful, values
from tests.faults import fail_once


def store(site, *records):
    site.harmful.upsert(create_dataframe(site.spark, records, STORED_FLOW))


def collect_alerted_ids(site):
    return values(site.harmful.read().filter("alerted"), "log_id")


def test_poll_is_noop_when_harmful_table_is_missing(site):
    assert AlertService(site.harmful, site.outbox).poll() == 0
    assert not site.outbox.exists()


def test_alert_message_contains_flow_details(site):
    store(
        site, harmful("7", ingestion_time=at(hours=2, microseconds=1999), service="%s")
    )
    AlertService(site.harmful, site.outbox, recipient="soc@example.org").poll()
    (alert,) = site.outbox.read().collect()
    assert (alert.delivery, alert.recipient) == ("queue", "soc@example.org")
    assert alert.subject == "[ALERT] DoS detected — severity HIGH"
    assert alert.body.split("\n") == [
        "THREAT DETECTED",
        "",
        "log_id:        7",
        "threat_label:  DoS",
        "severity:      HIGH",
        "protocol:      tcp",
        "service:       %s",
        "state:         FIN",
        "attack_cat:    Normal",
        "ingestion_time:2025-03-09 02:00:00.001",
    ]


def test_poll_selects_oldest_flows_with_exact_severity(site):
    minutes_by_id = {"9": 1, "10": 1, "late": 2, "early": 0}
    medium_flows = [
        harmful(log_id, severity="MEDIUM", ingestion_time=at(minutes=m))
        for log_id, m in minutes_by_id.items()
    ]
    store(
        site,
        *medium_flows,
        harmful("high"),
        harmful("done", severity="MEDIUM", alerted=True),
    )
    service = AlertService(site.harmful, site.outbox, severity="MEDIUM", poll_size=3)
    assert [service.poll() for _ in range(3)] == [3, 1, 0]
    assert values(site.outbox.read(), "position", "poll_no", "log_id") == [
        (1, 1, "early"),
        (2, 1, "10"),
        (3, 1, "9"),
        (4, 2, "late"),
    ]


@pytest.mark.parametrize("failing_table", ["outbox", "harmful"])
def test_failed_write_does_not_lose_or_duplicate_alerts(
    site, monkeypatch, failing_table
):
    store(site, *(harmful(log_id) for log_id in "abcde"))
    service = AlertService(site.harmful, site.outbox, poll_size=2)
    fail_once(monkeypatch, getattr(site, failing_table), "append")
    with pytest.raises(ConnectionError):
        service.poll()
    assert collect_alerted_ids(site) == []

    service.poll(whole_backlog=True)
    assert service.poll(whole_backlog=True) == 0
    assert values(site.outbox.read(), "log_id", "poll_no") == list(
        zip("abcde", [1, 1, 2, 2, 3], strict=True)
    )
    assert collect_alerted_ids(site) == list("abcde")


def test_service_recovers_from_failed_cycle(site, monkeypatch):
    store(site, harmful("1"))
    fail_once(monkeypatch, site.outbox, "append")
    AlertService(site.harmful, site.outbox).serve(interval_seconds=0, cycles=2)
    assert collect_alerted_ids(site) == ["1"]


def test_undeliverable_message_does_not_block_other_alerts(site):
    # Simulate email header injection through the subject.
    store(
        site, harmful("1", threat_label="DoS\nBcc: someone@example.org"), harmful("2")
    )
    assert (
        AlertService(
            site.harmful, site.outbox, poll_size=1, recipient="soc@example.org"
        ).poll()
        == 1
    )
    assert collect_alerted_ids(site) == values(site.outbox.read(), "log_id") == ["2"]


def test_redelivered_flow_does_not_trigger_duplicate_alert(site):
    service = AlertService(site.harmful, site.outbox)
    for expected in (1, 0):
        store(site, harmful("1"))
        assert service.poll() == expected
        assert collect_alerted_ids(site) == ["1"]


def test_very_large_message_is_queued(site):
    store(site, harmful("1", service="x" * (1 << 20)))
    AlertService(site.harmful, site.outbox, recipient="soc@example.org").poll()
    assert values(site.outbox.read(), "log_id", "delivery") == [("1", "queue")]


def test_backlog_stays_consistent_after_upserts_late_rows_and_compaction(site):
    def upsert_from_stream(*records):
        site.harmful.upsert(
            create_dataframe(site.spark, records, STORED_FLOW),
            array("id"),
            writer="stream",
        )

    service = AlertService(site.harmful, site.outbox, poll_size=1)
    upsert_from_stream(
        harmful("a"),
        harmful("downgraded"),
        harmful("waits"),
        harmful("newer", id=5, severity="LOW"),
    )
    service.poll()
    upsert_from_stream(
        harmful("downgraded", id=2, severity="LOW"),
        harmful("newer", id=4),
        harmful("new"),
    )
    for compact in (site.harmful.snapshot, site.harmful.fold, site.harmful.rewrite):
        compact()
        assert (
            values(service.backlog(), "log_id")
            == values(service.pending(), "log_id")
            == ["new", "waits"]
        )


def test_subsequent_polls_have_constant_job_count_and_do_not_read_history(
    spark, site, monkeypatch
):
    def make_load_spy(load):
        return lambda writes: loaded_writes.update(writes) or load(writes)

    store(site, *(harmful(str(i)) for i in range(20)))
    historical_writes = site.harmful.snapshot().writes
    service = AlertService(site.harmful, site.outbox, poll_size=1)
    service.poll()
    for table in (site.harmful, site.outbox):
        monkeypatch.setattr(table, "load", make_load_spy(table.load))
    poll_costs = set()
    for i in range(6):
        loaded_writes, job_group = set(), f"poll {i} of {site.root}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert service.poll() == 1
        assert not loaded_writes & historical_writes
        poll_costs.add(
            (
                len(loaded_writes),
                len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)),
            )
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(poll_costs) == 1


def test_mark_delivered_requires_successful_delivery_since_ingestion(site):
    store(site, harmful("timely"), harmful("earlier"), harmful("tried"))
    attempts = [
        make_attempt(1, "timely", "logged"),
        make_attempt(2, "earlier", "sent", at(seconds=-1)),
        make_attempt(3, "tried", "failed"),
    ]
    for is_new in (True, False):
        marked_df = mark_delivered(
            site.harmful, create_dataframe(site.spark, attempts, ALERT_ATTEMPT)
        )
        assert marked_df.collect() == [("timely", at(), is_new)]
        assert collect_alerted_ids(site) == ["timely"]

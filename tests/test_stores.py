"""Tests for normal and harmful store writes, store maintenance, and search index sync."""

from __future__ import annotations

import pytest

from flowsieve.jobs import maintenance, reporting, routing
from flowsieve.jobs.alerting import AlertService
from flowsieve.jobs.indexing import index_arrivals, sync_index
from flowsieve.jobs.ingestion import import_store
from flowsieve.operators import labeling
from flowsieve.schemas import (
    DOCUMENT,
    LABEL_MAP,
    MESSAGE_ID,
    PREDICTED_FLOW,
    STORED_FLOW,
)
from flowsieve.sources.stores import NormalStore
from tests import builders
from tests.builders import at, create_dataframe, harmful, normal, predicted, values
from tests.odd_tables import PROTOCOLS


def arrivals(spark, *predictions):
    label_map_df = create_dataframe(spark, builders.LABEL_MAP, LABEL_MAP)
    return labeling.label_arrivals(
        create_dataframe(spark, predictions, PREDICTED_FLOW), label_map_df
    )


@pytest.mark.parametrize("inline_labels", [labeling.MAX_INLINE_LABELS, 1])
def test_labels_match_label_map_regardless_of_inline_limit(
    spark, monkeypatch, inline_labels
):
    monkeypatch.setattr(labeling, "MAX_INLINE_LABELS", inline_labels)
    known_predictions = [
        predicted(i, label)
        for i, label in enumerate(("Normal", "normal", "Fuzzers", "Worms"))
    ]
    labeled_df = arrivals(
        spark, *known_predictions, predicted(9, "Normal", prediction=99)
    )
    assert values(
        labeled_df, "arrival_no", "threat_label", "severity", "is_harmful"
    ) == [
        (0, "Normal", "NONE", False),
        (1, "normal", "MEDIUM", True),
        (2, "Fuzzers", "LOW", True),
        (3, "Worms", "HIGH", True),
        (9, "UNKNOWN", "MEDIUM", True),
    ]


def test_each_protocol_has_own_partition_and_round_trips(spark, site):
    protocols = [
        None,
        *sorted({*PROTOCOLS, "p" * 300, "..", "_hidden", "__HIVE_DEFAULT_PARTITION__"}),
    ]
    site.normal.append(
        create_dataframe(
            spark, [normal(proto=proto) for proto in protocols], STORED_FLOW
        )
    )
    assert values(site.normal.read(), "proto") == protocols
    assert len(
        {file.rpartition("/")[0].lower() for file in site.normal.read().inputFiles()}
    ) == len(protocols)
    for proto in ("tcp", "06", "", None):
        assert values(site.normal.read_protocol(proto), "proto") == [proto]


def test_reads_external_store_partitioned_by_protocol(spark, tmp_path):
    flows_df = create_dataframe(
        spark, [normal(proto="06"), normal(proto="17")], STORED_FLOW
    )
    flows_df.write.parquet(str(tmp_path / "old"), partitionBy="proto")
    assert values(NormalStore(spark, tmp_path / "old").read(), *STORED_FLOW) == values(
        flows_df, *STORED_FLOW
    )


def test_import_store_rejects_missing_path_or_columns(spark, site):
    with pytest.raises(FileNotFoundError, match="nothing to adopt"):
        import_store(site.path("mistyped"), site.normal)
    spark.range(1).write.parquet(site.path("other"))
    with pytest.raises(ValueError, match="lacks the columns: log_id"):
        import_store(site.path("other"), site.normal)
    assert not site.normal.exists()


def test_overlapping_loads_append_each_arrival_once(spark, site):
    first, second, third = (
        predicted(arrival_no, "Normal", log_id=None) for arrival_no in range(3)
    )
    loads = ([first, first, third], [first, second], [second, third])
    assert [routing.append_normal(site, arrivals(spark, *load)) for load in loads] == [
        2,
        1,
        0,
    ]
    assert values(site.normal.read(), "id") == [0, 1, 2]


def test_load_without_normal_flows_writes_nothing(spark, site):
    assert routing.append_normal(site, arrivals(spark, predicted(1, "DoS"))) == 0
    assert not site.normal.exists()


def test_upsert_harmful_is_idempotent(spark, site):
    site.harmful.replace(
        create_dataframe(
            spark,
            [harmful("old", alerted=True), harmful("kept", alerted=True)],
            STORED_FLOW,
        )
    )
    incoming_df = arrivals(
        spark,
        predicted(1, "DoS", log_id="old"),
        predicted(2, "Fuzzers", log_id="old"),
        predicted(3, "Normal", log_id="kept"),
        predicted(4, "DoS", log_id=None),
    )
    for _ in range(2):
        routing.upsert_harmful(site, incoming_df)
        assert values(site.harmful.read(), "log_id", "severity", "alerted") == [
            ("kept", "HIGH", True),
            ("old", "LOW", False),
        ]
        assert values(site.rejected_flows.read(), "id", "status") == [(4, "no_id")]


def test_last_writer_wins_and_replays_are_ignored(spark, site):
    def route_and_read(label, batch_name):
        flow_df = create_dataframe(
            spark,
            [harmful("a", threat_label=label, msg_partition=0, msg_offset=1)],
            MESSAGE_ID | STORED_FLOW,
        )
        routing.route_batch(site, flow_df, labeling.message_version(), batch_name)
        return values(site.harmful.read(), "threat_label")

    def upsert_and_read(arrival_no, label):
        actions_df = routing.upsert_harmful(
            site, arrivals(spark, predicted(arrival_no, label, log_id="a"))
        )
        return values(actions_df, "merge_action") + values(
            site.harmful.read(), "threat_label"
        )

    assert route_and_read("Fuzzers", "stream-1") == ["Fuzzers"]
    assert upsert_and_read(9, "Worms") == ["replaced", "Worms"]
    assert upsert_and_read(1, "DoS") == ["replaced", "DoS"]
    assert (
        upsert_and_read(9, "Worms") == route_and_read("Fuzzers", "stream-1") == ["DoS"]
    )
    assert route_and_read("Generic", "stream-2") == ["Generic"]


def test_compaction_deduplicates_against_previously_compacted_rows(spark, site):
    def append_flows(*flow_ids):
        site.normal.append(
            create_dataframe(
                spark,
                [normal(id=flow_id, log_id=None) for flow_id in flow_ids],
                STORED_FLOW,
            )
        )

    append_flows(1, 1, 2)
    append_flows(2, None)
    assert maintenance.compact_normal_store(site.normal) == (2, 5, 1, 3)
    append_flows(None, 3)
    assert maintenance.compact_normal_store(site.normal) == (2, 5, 2, 4)
    assert maintenance.compact_normal_store(site.normal, whole=True) == (2, 4, 1, 4)
    assert values(site.normal.read(), "id") == [None, 1, 2, 3]


def test_replayed_arrivals_are_skipped_after_compaction(spark, site):
    first, duplicate = (
        predicted(arrival_no, "Normal", id=0, log_id="same") for arrival_no in (1, 2)
    )
    assert routing.append_normal(site, arrivals(spark, first, duplicate)) == 2
    assert maintenance.compact_all(site).rows_after == 1
    assert [
        routing.append_normal(site, arrivals(spark, *load))
        for load in ([first, duplicate], [duplicate])
    ] == [0, 0]


def test_compaction_does_not_trigger_incremental_reprocessing(spark, site):
    site.normal.append(create_dataframe(spark, [normal()], STORED_FLOW))
    for label in ("Worms", "DoS"):
        site.harmful.upsert(
            create_dataframe(spark, [harmful("1", threat_label=label)], STORED_FLOW)
        )
    assert (sync_index(site), reporting.refresh_changed_hours(site)) == ((1, 0), [at()])
    for full_compaction in (False, True):
        maintenance.compact_all(site, full_compaction)
        assert (sync_index(site), reporting.refresh_changed_hours(site)) == ((0, 0), [])


def test_files_become_obsolete_only_after_incremental_jobs_catch_up(spark, site):
    site.normal.append(create_dataframe(spark, [normal()], STORED_FLOW))
    reporting.refresh_rollup(site)
    maintenance.compact_all(site)
    assert not [
        path for path in maintenance.obsolete_paths(site) if "/normal/data/" in path
    ]
    reporting.refresh_changed_hours(site)
    assert [
        path for path in maintenance.obsolete_paths(site) if "/normal/data/" in path
    ]


def test_regrade_updates_only_severity_and_is_idempotent(spark, site):
    flows = [
        harmful("1", severity="LOW", alerted=True),
        harmful("2", severity="LOW"),
        harmful("3"),
    ]
    site.harmful.replace(create_dataframe(spark, flows, STORED_FLOW))
    assert values(maintenance.regrade(site.harmful), "log_id", "becomes_pending") == [
        ("1", False),
        ("2", True),
    ]
    stored_flows = [
        row.asDict() for row in site.harmful.read().orderBy("log_id").collect()
    ]
    assert stored_flows == [flow | {"severity": "HIGH"} for flow in flows]
    assert maintenance.regrade(site.harmful).isEmpty()


def test_only_flows_matching_index_mapping_are_indexed(spark, site):
    flows_df = arrivals(
        spark,
        predicted(1, "DoS", producer_timestamp="2025-03-09T03:30:00.0019+01:00"),
        predicted(2, "DoS", producer_timestamp="2025-02-30T00:00:00Z"),
        predicted(3, "DoS", log_id=None),
    )
    with pytest.raises(ValueError, match="lacks the columns: sttl"):
        index_arrivals(site, flows_df.drop("sttl"))
    index_arrivals(site, flows_df)
    assert site.documents.read().dtypes == list(DOCUMENT.items())
    assert values(site.documents.read(), "log_id", "producer_timestamp") == [
        ("1", at(hours=2.5, milliseconds=1))
    ]
    assert values(site.rejected_flows.read(), "id", "status") == [
        (2, "bad_date"),
        (3, "no_id"),
    ]


def test_sync_index_applies_store_changes_incrementally(spark, site):
    flows = [
        harmful("1"),
        harmful("2", severity="LOW"),
        harmful("3", producer_timestamp=""),
    ]
    site.harmful.replace(create_dataframe(spark, flows, STORED_FLOW))
    assert [sync_index(site), sync_index(site)] == [(3, 1), (0, 0)]
    AlertService(site.harmful, site.outbox).poll()
    assert sync_index(site) == (2, 1)
    assert values(site.documents.read(), "log_id", "alerted") == [
        ("1", True),
        ("2", False),
        ("3", True),
    ]
    assert values(site.rejected_flows.read(), "log_id") == ["3"]


def test_upsert_with_invalid_timestamp_leaves_no_stale_document(spark, site):
    for flow in (
        harmful("1"),
        harmful("1", threat_label="Worms", producer_timestamp="yesterday"),
    ):
        site.harmful.upsert(create_dataframe(spark, [flow], STORED_FLOW))
        sync_index(site)
    assert values(site.documents.read(), "threat_label", "producer_timestamp") == [
        ("Worms", None)
    ]

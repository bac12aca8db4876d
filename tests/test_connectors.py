"""Tests for Kafka and Elasticsearch connector inputs and outputs, without running either service."""

from __future__ import annotations

import dataclasses
import json

from flowsieve.jobs.indexing import import_index, sync_index
from flowsieve.schemas import MESSAGE, STORED_FLOW
from flowsieve.sources.stores import HarmfulStore, SearchIndex
from flowsieve.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.builders import at, create_dataframe, harmful, values


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql(
        "SELECT 2 `partition`, 7L `offset`, TIMESTAMP '2025-03-09 02:30:00Z' `timestamp`, "
        "binary(NULL) `key`, binary('é') `value`"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == list(MESSAGE.items())
    assert messages_df.collect() == [(2, 7, at(hours=2.5), None, "é")]


def test_converts_messages_to_kafka_records(spark):
    records_df = to_kafka_records(
        spark.sql("SELECT '1' msg_key, '{}' msg_value, map('line_no', '2') msg_headers")
    )
    assert (
        dict(records_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    )
    assert records_df.collect() == [("1", "{}", [("line_no", b"2")])]


def test_kafka_options_can_be_overridden(spark):
    topic = KafkaTopic(spark, "broker:9092", "flows", {"failOnDataLoss": "true"})
    expected = {
        "subscribe": "flows",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    assert topic.reader_options(from_latest=True).items() >= expected.items()
    assert int(topic.stream_options()["maxOffsetsPerTrigger"]) > 0
    assert (
        topic.writer_options().items()
        >= {"topic": "flows", "kafka.acks": "all"}.items()
    )


def test_documents_round_trip_through_search_index(spark, site, tmp_path):
    # JSON files stand in for the index.
    site = dataclasses.replace(
        site, documents=SearchIndex(spark, str(tmp_path / "index"), source="json")
    )
    site.harmful.upsert(
        create_dataframe(
            spark,
            [harmful(log_id, ingestion_time=at(hours=2.5)) for log_id in "12"],
            STORED_FLOW,
        )
    )
    sync_index(site)
    lines = [
        line
        for file in (tmp_path / "index").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    document = json.loads(lines[0])
    field_mappings = SearchIndex.mapping()["mappings"]["properties"]
    assert list(document) == list(field_mappings)
    assert {
        name: document[name]
        for name, field in field_mappings.items()
        if field["type"] == "date"
    } == {
        "ingestion_time": "2025-03-09T02:30:00.000Z",
        "producer_timestamp": "2025-03-09T00:00:00.000Z",
    }

    new_site = dataclasses.replace(site, harmful=HarmfulStore(spark, tmp_path / "new"))
    new_site.harmful.upsert(
        create_dataframe(spark, [harmful("2", threat_label="Worms")], STORED_FLOW)
    )
    assert import_index(new_site) == 2
    assert values(new_site.harmful.read(), "log_id", "threat_label") == [
        ("1", "DoS"),
        ("2", "Worms"),
    ]

"""Tests for the physical plan properties that affect performance and skew at scale."""

from __future__ import annotations

import re

import pytest

from flowsieve.jobs.alerting import AlertService
from flowsieve.operators.captures import filter_valid_flows, with_row_index
from flowsieve.operators.messages import scorable
from flowsieve.plans import catalog
from flowsieve.plans.common import (
    arrivals,
    read_decoded_messages,
    read_repartitioned_lines,
    create_deployment_with_stores,
)
from flowsieve.schemas import STORED_FLOW
from flowsieve.sources.captures import read_capture_lines
from flowsieve.sources.inputs import stream_table
from flowsieve.sources.stores import NormalStore
from flowsieve.streaming.runner import StreamConfig
from tests.builders import (
    HEADER,
    at,
    csv_line,
    flow,
    create_dataframe,
    harmful,
    normal,
    values,
)

# HotSpot does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled, so plans are final before execution, and untruncated plan output."""
    static_session = spark.newSession()
    static_session.conf.set("spark.sql.adaptive.enabled", False)
    static_session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return static_session


@pytest.fixture
def explained(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def test_filtered_predictions_parse_and_score_each_message_once_in_jvm(
    session, small_dir, model, explained
):
    predictions_df = model.score(scorable(read_decoded_messages(session, small_dir)))
    plan = explained(
        predictions_df.filter("threat_label != 'Normal' AND confidence > 0.5")
    )
    assert plan.count("from_json(") == 1
    assert plan.count("unwrap_udt(") == 1
    assert "Python" not in plan


def test_parser_codegen_stays_within_jit_method_size_limit(
    session, small_dir, explained
):
    parsed_dfs = [
        catalog()[name](session, small_dir)
        for name in ("clean_flow_messages", "message_field_quality")
    ]
    for df in (
        filter_valid_flows(read_repartitioned_lines(session, small_dir)),
        *parsed_dfs,
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen"))
        assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "normal_traffic_overview",
            "ingestion_time dur proto sbytes dbytes threat_label",
        ),
        ("confusion_matrix", "attack_cat threat_label"),
        ("topic_offset_gaps", "msg_partition msg_offset msg_time"),
        ("batch_routing_counts", "arrival_no batch_id prediction"),
        ("store_counts", "log_id ingestion_time severity alerted"),
    ],
)
def test_query_prunes_unused_columns(session, small_dir, explained, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explained(catalog()[name](session, small_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(columns.split())


@pytest.mark.parametrize("name", ["largest_harmful_flows", "top_attacked_services"])
def test_ranking_applies_window_group_limit_before_shuffle(
    session, small_dir, explained, name
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        explained(catalog()[name](session, small_dir), "simple"),
    )


def test_harmful_filter_is_pushed_below_arrival_deduplication(
    session, small_dir, explained
):
    plan = explained(arrivals(session, small_dir).filter("is_harmful"), "simple")
    assert plan.index("Exchange") < plan.index("Filter")


def test_pending_filter_is_pushed_down_to_parquet_after_upsert(
    session, small_dir, explained
):
    deployment = create_deployment_with_stores(session, small_dir)
    deployment.harmful.upsert(create_dataframe(session, [harmful("0")], STORED_FLOW))
    plan = explained(AlertService(deployment.harmful, deployment.outbox).pending())
    assert re.search(
        r"harmful_logs.parquet\]\nPushedFilters: .*EqualTo\(severity,HIGH\)", plan
    )


def test_read_protocol_prunes_partitions(session, tmp_path, explained):
    store = NormalStore(session, tmp_path / "normal")
    store.append(
        create_dataframe(
            session, [normal(proto="tcp"), normal(proto="gre")], STORED_FLOW
        )
    )
    assert re.search(
        r"PartitionFilters: .*proto_key#\d+ = gre",
        explained(store.read_protocol("gre")),
    )


def test_read_days_prunes_partitions(session, tmp_path, explained):
    store = NormalStore(session, tmp_path / "normal")
    flows = [
        normal(proto=proto, ingestion_time=at(days=day))
        for proto in ("tcp", "gre")
        for day in (0, 1)
    ]
    store.append(create_dataframe(session, flows, STORED_FLOW))
    first_day_df = store.read_days([at().date()])
    assert values(first_day_df, "proto", "ingestion_time") == [
        ("gre", at()),
        ("tcp", at()),
    ]
    assert re.search(
        r"PartitionFilters: .*day#\d+ = 2025-03-09", explained(first_day_df)
    )


def test_capture_lines_and_flows_are_indexed_without_shuffle(
    session, tmp_path, explained
):
    (tmp_path / "capture.csv").write_text("\n".join([HEADER, csv_line(flow())]))
    indexed_df = with_row_index(
        filter_valid_flows(read_capture_lines(session, str(tmp_path)))
    )
    assert not re.search(r"\bExchange", explained(indexed_df))


def test_streaming_deduplication_runs_without_python(session, small_dir, explained):
    arrivals_df = stream_table(session, small_dir, "predicted_flows")
    assert "Arrow" not in explained(
        StreamConfig("unused").drop_copies(arrivals_df, "arrival_no")
    )


def test_skewed_append_is_spread_across_tasks(session, tmp_path):
    single_flow_df = create_dataframe(session, [normal()], STORED_FLOW)
    skewed_df = single_flow_df.selectExpr(
        "*", "explode(sequence(1, 4000)) AS copy"
    ).repartition(8, "copy")
    store = NormalStore(session, tmp_path / "normal")
    assert store.append(skewed_df) == 4000
    assert len(store.read().inputFiles()) >= 4

"""Tests that training and classification avoid recomputation and unnecessary work."""

from __future__ import annotations

import re

import pytest

from flowsieve.jobs.bring_up import bring_up
from flowsieve.jobs.ingestion import backfill_scores
from flowsieve.jobs.training import train
from flowsieve.model import forest
from flowsieve.model.explain import with_feature_contributions
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.plans import models
from flowsieve.schemas import CAPTURE_LINE, FEATURES, FLOW, MESSAGE, MESSAGE_FIELDS
from flowsieve.streaming import classifier
from flowsieve.streaming.runner import StreamConfig
from tests.builders import (
    SMALL_FOREST,
    capture,
    csv_line,
    create_dataframe,
    make_message,
    make_payload,
    make_training_flows,
    make_separable_flow,
    values,
    write_tables,
)


def make_messages(*categories):
    return [
        make_message(offset, make_payload(make_separable_flow(category), log_id="a"))
        for offset, category in enumerate(categories)
    ]


def run_classifier(site, model, messages):
    site.models.save(model)
    site.topic.deliver(create_dataframe(site.spark, messages, MESSAGE))
    config = StreamConfig.until_caught_up(site.checkpoint("classifier"))
    classifier.start_classifier(
        site, site.topic.stream(config.checkpoint), config
    ).awaitTermination()


def record_calls(monkeypatch, target, name, extract):
    """Spy on a function and return a list that records ``extract(*args)`` for each call."""

    def spy(*args):
        calls.append(extract(*args))
        return original(*args)

    calls, original = [], getattr(target, name)
    monkeypatch.setattr(target, name, spy)
    return calls


def test_storage_status_joins_only_harmful_verdicts(spark, site, model, monkeypatch):
    run_classifier(site, model, make_messages("Normal", "DoS", "DoS", "Normal"))
    join_inputs = record_calls(
        monkeypatch, type(spark.range(0)), "join", lambda left_df, *_: left_df
    )
    status_df = classifier.verdicts_with_storage_status(site)
    assert values(status_df, "msg_offset", "is_stored") == [
        (0, True),
        (1, False),
        (2, True),
        (3, True),
    ]
    assert values(join_inputs[-1], "msg_offset") == [1, 2]


@pytest.fixture
def scored_fields(monkeypatch):
    """Record the decoded message fields passed to each ``ThreatModel.score`` call."""
    return record_calls(
        monkeypatch,
        forest.ThreatModel,
        "score",
        lambda _, flows_df: MESSAGE_FIELDS.keys() & flows_df.columns,
    )


def test_threshold_curve_decodes_only_features_and_label(
    spark, model, tmp_path, monkeypatch, scored_fields
):
    monkeypatch.setattr(models, "fit", lambda _: model)
    # The id is synthetic and deliberately has the wrong type.
    messages = [
        *make_messages("Normal"),
        make_message(1, make_payload(make_separable_flow("DoS"), label=1, id=[1])),
    ]
    curve_df = models.detection_threshold_curve(
        spark, write_tables(tmp_path, flow_messages=messages)
    )
    assert curve_df.filter("threshold_pct = 50").first() == (50, 1, 1, 1, 0, 1.0, 0.0)
    assert scored_fields == [{*FEATURES, "label"}]


def test_each_contribution_formats_only_its_own_feature(spark, model, capsys):
    contributions_df = with_feature_contributions(
        model.score(create_dataframe(spark, [make_separable_flow("DoS")], FLOW)),
        model,
        count=len(FEATURES),
    )
    expected = {name: str(make_separable_flow("DoS")[name]) for name in FEATURES}
    assert dict(values(contributions_df, "feature_name", "feature_value")) == expected
    contributions_df.select("feature_value").explain()
    assert "array(cast(dur" not in capsys.readouterr().out


def test_batches_are_cached_uncompressed_without_affecting_other_jobs(
    spark, site, model, monkeypatch
):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    compression_settings = record_calls(
        monkeypatch, classifier, "cached", lambda df: df.sparkSession.conf.get(conf_key)
    )
    run_classifier(site, model, make_messages("Normal"))
    assert (compression_settings, spark.conf.get(conf_key)) == (["false"], "true")


def test_backfill_decodes_only_features_and_output_columns(
    spark, site, model, scored_fields
):
    site.models.save(model)
    backfill_scores(
        create_dataframe(spark, make_messages("DoS"), MESSAGE), site.models, site.scores
    )
    assert values(site.scores.read(), "log_id", "attack_cat", "threat_label") == [
        ("a", "DoS", "DoS")
    ]
    assert scored_fields == [{*FEATURES, "log_id", "attack_cat"}]


def test_bring_up_reads_each_capture_line_once(spark, site):
    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    lines_read = spark.sparkContext.accumulator(0)
    lines_df = create_dataframe(
        spark, capture("a.csv", map(csv_line, make_training_flows())), CAPTURE_LINE
    )
    report = bring_up(
        site, lines_df.mapInArrow(count_rows, lines_df.schema), SMALL_FOREST
    )
    assert (report.published, report.routed_normal, report.routed_harmful) == (
        120,
        60,
        60,
    )
    assert lines_read.value == 121


def test_training_examples_are_persisted_to_disk_only(spark, monkeypatch):
    storage_levels = record_calls(
        monkeypatch, forest, "_grow", lambda examples_df, _: examples_df.storageLevel
    )
    flows_df = create_dataframe(spark, make_training_flows(), FLOW)
    assert forest.fit(flows_df, SMALL_FOREST).evaluate(flows_df) == (1.0, 1.0)
    assert [(level.useDisk, level.useMemory) for level in storage_levels] == [
        (True, False)
    ]


def get_plan_nodes_calling(function_name, df, capsys):
    """Return the type of the plan node containing each call to ``function_name``.

    Calls inside a lambda, which Spark interprets instead of compiling, are reported as ``lambda``.
    """
    session = df.sparkSession
    conf_key = "spark.sql.debug.maxToStringFields"
    session.conf.set(conf_key, 1000)
    df.explain()
    session.conf.unset(conf_key)
    node_types = []
    for line in capsys.readouterr().out.splitlines():
        call_stack = []
        for token in re.findall(r"\w*\(|\)", line):
            if token == f"{function_name}(":
                node_types.append(
                    "lambda"
                    if "lambdafunction(" in call_stack
                    else re.search("[A-Za-z]+", line)[0]
                )
            call_stack = call_stack[:-1] if token == ")" else [*call_stack, token]
    return node_types


def test_numeric_capture_columns_are_cast_once_with_codegen(spark, capsys):
    flows_df = filter_valid_flows(
        create_dataframe(
            spark,
            capture("a.csv", [csv_line(make_separable_flow("DoS"))]),
            CAPTURE_LINE,
        )
    )
    assert flows_df.select(*FLOW).first().asDict() == make_separable_flow("DoS")
    assert get_plan_nodes_calling("try_cast", flows_df, capsys) == [
        "Project" for data_type in FLOW.values() if data_type != "string"
    ]


def test_sort_key_for_large_inputs_uses_codegen(spark, capsys):
    partitioned_df = forest._sample_and_partition(
        create_dataframe(spark, make_training_flows(), FLOW),
        1_000_000,
        forest.STANDARD_FOREST,
    )
    assert get_plan_nodes_calling("LOG10", partitioned_df, capsys) == [
        "Project" for name in FEATURES if FLOW[name] != "string"
    ]


def test_training_report_counts_flows_without_scanning_feature_columns(
    spark, site, monkeypatch, capsys
):
    collected_dfs = record_calls(
        monkeypatch, type(spark.range(0)), "first", lambda df: df
    )
    lines = capture(
        "a.csv",
        map(csv_line, [*make_training_flows(), make_separable_flow("DoS", dur=None)]),
    )
    report = train(
        create_dataframe(spark, lines, CAPTURE_LINE), site.models, SMALL_FOREST
    )
    assert (report.total_rows, report.complete_rows, report.accuracy) == (121, 120, 1.0)
    collected_dfs[0].explain("formatted")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(read_schemas) == {"split_name:string,is_complete:boolean"}

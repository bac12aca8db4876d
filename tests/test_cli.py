"""End-to-end CLI tests, from capture files to alerts and reports."""

from __future__ import annotations

import pytest

from flowsieve.cli import build_parser, main
from flowsieve.cli.options import build_deployment
from flowsieve.schemas import ALERT_ATTEMPT, MESSAGE
from flowsieve.sources.inputs import table_path
from flowsieve.sources.reporting import JdbcRollupTable
from flowsieve.sources.stores import SearchIndex
from flowsieve.sources.topics import KafkaTopic
from tests.builders import (
    HEADER,
    LABEL_MAP,
    at,
    make_attempt,
    csv_line,
    flow,
    create_dataframe,
    harmful,
    make_message,
    normal,
    make_payload,
    predicted,
    make_training_flows,
    make_separable_flow,
    values,
    write_tables,
)


@pytest.fixture
def run(site, capsys):
    def run_cli(*args):
        main([*map(str, args), "--root", site.root])
        return capsys.readouterr().out

    return run_cli


def test_deployment_commands_end_to_end(site, run, tmp_path):
    capture_path = tmp_path / "capture.csv"
    flows = [*make_training_flows(Normal=60, DoS=40), flow(proto=None), flow(swin=None)]
    capture_path.write_text(
        "\n".join([HEADER, *map(csv_line, flows), "a line cut short"])
    )

    assert run("bring-up", "--captures", capture_path, "--trees", 3, "--depth", 3) == (
        "BringUpReport(published=102, no_proto=1, incomplete=1, scored=100, routed_normal=60, "
        "routed_harmful=40, normal_rows=60, harmful_documents=40)\n"
    )
    assert "sent=102" in run("publish", "--captures", capture_path, "--passes", 1)
    assert '{"state": "finished", "sent": 102, "total": 102' in run("status")
    run("classifier", "--once")
    assert "|102 " in run("progress", "classifier")
    assert "|harmful|80|80|80|" in run("status").replace(" ", "")

    assert run("alerts", "--once") == "Processed 50 alerts.\n"
    assert run("alerts", "--once", "--whole-backlog") == "Processed 30 alerts.\n"
    assert run("report").splitlines()[1:] == [
        "  Normal: 120 events",
        "  DoS: 80 events",
    ]
    assert "files_after=1, rows_after=120" in run("compact")
    assert run("rollup", "--incremental").startswith("Refreshed")
    assert f"{site.root}/normal/data/" in run("obsolete")
    assert run("regrade") == "Regraded 0 documents.\n"
    assert run("index") == "IndexReport(indexed=80, bad_dates=0)\n"
    assert run("backfill").startswith("Scored 200 messages.")
    assert site.quarantine.read().count() == 4
    comparison_output = run("compare-models", "--candidate", site.path("models"))
    assert "|DoS|DoS|HIGH|HIGH|false|false|80|" in comparison_output.replace(" ", "")
    assert run("load", "--captures", capture_path) == "Loaded 103 new lines.\n"


def test_downstream_streams_consume_classifier_output(
    spark, site, model, run, tmp_path
):
    categories = ["Normal", "Normal", "DoS", "DoS"]
    messages = [
        make_message(offset, make_payload(make_separable_flow(name), log_id=offset))
        for offset, name in enumerate(categories)
    ]
    site.topic.deliver(
        create_dataframe(spark, [*messages, messages[3] | {"msg_offset": 4}], MESSAGE)
    )
    site.models.save(model)
    attempts_path = tmp_path / "attempts"
    create_dataframe(
        spark, [make_attempt(1, "2", "sent", at(minutes=1))], ALERT_ATTEMPT
    ).write.parquet(str(attempts_path))

    run("retry-filter", "--from-earliest", "--once")
    run("classifier", "--after-retry-filter", "--once")
    site.verdicts.fold()
    for stream in ("live-rollup", "harmful-share", "attack-bursts"):
        run(stream, "--once")
    for stream in ("live-alerts", "overdue-alerts"):
        run(stream, "--attempts", attempts_path, "--once")
    assert values(site.rollup.read(), "threat_label", "total_events") == [
        ("DoS", 2),
        ("Normal", 2),
    ]
    assert values(site.harmful_share.read(), "harmful_share") == [0.5] * 10
    assert values(site.attack_bursts.read(), "flows") == [2]
    assert (
        values(site.outbox.read(), "log_id")
        == values(site.overdue_alerts.read(), "log_id")
        == ["3"]
    )
    assert run("mark-delivered", "--attempts", attempts_path) == "Marked 1 documents.\n"


def test_adopted_stores_accept_externally_classified_flows(spark, run, tmp_path):
    existing_tables = {
        "normal_logs": [normal(log_id="old")],
        "harmful_logs": [harmful("2", threat_label="Worms")],
    }
    predictions = [predicted(1, "Normal"), predicted(2, "DoS")]
    data_dir = write_tables(
        tmp_path, predicted_flows=predictions, label_map=LABEL_MAP, **existing_tables
    )
    run(
        "adopt",
        "--normal",
        table_path(data_dir, "normal_logs"),
        "--harmful",
        table_path(data_dir, "harmful_logs"),
    )
    run("router", "--data", data_dir, "--once")
    run(
        "sql",
        "SELECT * FROM normal UNION ALL SELECT * FROM harmful",
        "--output",
        tmp_path / "all",
        "--format",
        "json",
    )
    stored = values(spark.read.json(str(tmp_path / "all")), "log_id", "threat_label")
    assert stored == [("1", "Normal"), ("2", "DoS"), ("old", "Normal")]
    assert (
        run("catch-up", "--data", data_dir)
        == "CatchUpReport(alerts_before=1, alerts_after=0, rollup_rows=2)\n"
    )


def test_query_runs_without_deployment(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "store_counts",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "counts")), "store_name") == [
        "harmful",
        "normal",
    ]


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="publish: There are no capture files at"):
        run("publish", "--captures", tmp_path / "absent.csv")
    with pytest.raises(SystemExit, match="Train one first"):
        run("classifier", "--once")


def test_options_configure_external_sources_and_sinks(spark):
    args = (
        "status --root /data --normal-store /lake/normal --kafka broker:9092 --kafka-option minPartitions=64 "
        "--search-index threats --search-option es.nodes=search --reporting-url postgresql://db/reporting"
    )
    site = build_deployment(spark, build_parser().parse_args(args.split()))
    assert (site.normal.folder.path, site.harmful.folder.path) == (
        "/lake/normal",
        "/data/harmful",
    )
    assert site.topic == KafkaTopic(
        spark, "broker:9092", "raw-logs", {"minPartitions": "64"}
    )
    assert site.documents == SearchIndex(spark, "threats", {"es.nodes": "search"})
    assert site.rollup == JdbcRollupTable(spark, "jdbc:postgresql://db/reporting")

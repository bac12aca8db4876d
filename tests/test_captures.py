"""Tests for reading, loading and publishing CSV captures. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from flowsieve.jobs.ingestion import load_captures
from flowsieve.jobs.publishing import publish, publish_passes
from flowsieve.operators.captures import filter_valid_flows, parse_lines
from flowsieve.operators.messages import decode
from flowsieve.operators.topic_health import offset_gaps
from flowsieve.plans import common_sql
from flowsieve.plans.captures import publish_flow_messages, publish_progress_report
from flowsieve.schemas import CAPTURE_LINE, FLOW, MESSAGE_FIELDS
from flowsieve.sources.captures import read_capture_lines
from tests.builders import (
    HEADER,
    START,
    capture,
    csv_line,
    flow,
    create_dataframe,
    values,
)
from tests.comparison import run_sql
from tests.odd_tables import SERVICES


def create_capture_lines_df(spark, *lines, file_name="a.csv"):
    return create_dataframe(spark, capture(file_name, lines), CAPTURE_LINE)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(2000)],
        "short.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join([*lines, ""]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    actual = values(read_capture_lines(session, str(tmp_path)), *CAPTURE_LINE)
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    assert [
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in actual
    ] == expected


def test_missing_captures_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no capture files at .*absent"):
        read_capture_lines(spark, str(tmp_path / "absent"))


def test_quoted_fields_round_trip(spark):
    services = [*SERVICES, '"', '""', ",", '",', " padded "]
    lines = [csv_line(flow(service=service)) for service in services]
    assert [next(csv.reader([line]))[3] for line in lines] == services
    actual = values(
        filter_valid_flows(create_capture_lines_df(spark, *lines)), "line_no", "service"
    )
    assert [service for _, service in actual] == [
        service or None for service in services
    ]


@pytest.mark.parametrize(
    ("column", "accepted", "refused"),
    [
        (
            "spkts",
            {
                "3.0": 3,
                "+7": 7,
                "-0": 0,
                "": None,
                "2147483647": 2**31 - 1,
                "-2147483648.0": -(2**31),
            },
            ["3.5", "3.", "3.00", " 3", "1e2", "2147483648", "NaN", "٣", "+"],
        ),
        ("sbytes", {str(2**63 - 1): 2**63 - 1, "0" * 30: 0}, [str(2**63), "1L"]),
        (
            "dur",
            {"1e3": 1000.0, ".5": 0.5, "-2": -2.0, "1.": 1.0},
            ["1d", "1f", "nan", "Infinity", "0x1p3", "1 ", "."],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, column, accepted, refused):
    lines_df = create_capture_lines_df(
        spark, *(csv_line(flow(**{column: text})) for text in [*accepted, *refused])
    )
    actual = [
        row[1:] for row in values(parse_lines(lines_df), "line_no", "status", column)
    ]
    assert actual == [("ok", value) for value in accepted.values()] + [
        ("bad_number", None)
    ] * len(refused)


def test_load_captures_is_idempotent(spark, site):
    first_file_df = create_capture_lines_df(
        spark, csv_line(flow(id=1)), "short", HEADER
    )
    both_files_df = first_file_df.union(
        create_capture_lines_df(spark, csv_line(flow(id=2)), file_name="b.csv")
    )
    assert [
        load_captures(lines_df, site.captures)
        for lines_df in (first_file_df, both_files_df, both_files_df)
    ] == [3, 1, 0]
    assert values(site.captures.flows(), "id") == [1, 2]
    assert values(site.captures.quarantine(), *CAPTURE_LINE, "status") == [
        ("a.csv", 3, "short", "field_count"),
        ("a.csv", 4, HEADER, "bad_number"),
    ]


def test_published_messages_match_source_lines(spark, odd_dir):
    lines = run_sql(
        odd_dir,
        f"WITH {common_sql.LINES_CTE} FROM good_lines ORDER BY file_name, line_no",
    ).to_pylist()
    messages = (
        publish_flow_messages(spark, odd_dir).orderBy("file_name", "line_no").collect()
    )
    for line, message in zip(lines, messages, strict=True):
        fields = json.loads(message.msg_value)
        flow_without_nan = {
            name: None if line[name] != line[name] else line[name] for name in FLOW
        }
        assert list(fields) == list(MESSAGE_FIELDS)
        assert (
            datetime.fromisoformat(fields.pop("producer_timestamp")).tzinfo
            == timezone.utc
        )
        assert repr(fields) == repr(flow_without_nan | {"log_id": line["row_index"]})
        assert (message.file_name, message.line_no) == (
            line["file_name"],
            line["line_no"],
        )
        assert message.msg_key == message.log_id == str(line["row_index"])


def test_publish_preserves_infinite_values(spark, site):
    assert publish(
        create_capture_lines_df(
            spark, csv_line(flow(rate="-1e999", service="Infinity"))
        ),
        site.topic,
    ) == (1, 1)
    assert values(decode(site.topic.read()), "rate", "service") == [
        (-math.inf, "Infinity")
    ]


def test_passes_have_contiguous_offsets_and_unique_keys(spark, site):
    lines_df = create_capture_lines_df(spark, csv_line(flow()), "bad", csv_line(flow()))
    assert publish_passes(
        lines_df, site.topic, [START, START + timedelta(seconds=1)]
    ) == (4, 2)
    messages_df = site.topic.read()
    assert values(messages_df, "msg_key") == [
        "0-1741478400",
        "0-1741478401",
        "1-1741478400",
        "1-1741478401",
    ]
    assert (
        messages_df.select(count_distinct("msg_partition", "msg_offset")).first()[0]
        == 4
    )
    assert offset_gaps(messages_df).isEmpty()


def test_rejects_two_passes_in_same_second(spark, site):
    with pytest.raises(ValueError, match="later second"):
        publish_passes(
            create_capture_lines_df(spark, csv_line(flow())),
            site.topic,
            [START, START + timedelta(milliseconds=5)],
        )


def test_publish_does_not_read_earlier_deliveries(spark, site):
    lines_df = create_capture_lines_df(spark, csv_line(flow()))
    publish(lines_df, site.topic)
    for file in Path(site.topic.folder.path).glob("delivery=0/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("this is not Parquet")
    publish(lines_df, site.topic)
    assert values(
        spark.read.parquet(site.topic.folder / "delivery=1"), "msg_offset"
    ) == [1]


def test_publish_reports_progress_and_records_failure(spark, site, monkeypatch):
    def fail_on_third_call(messages):
        states.append(status.latest_version()[1])
        if len(states) == 3:
            raise ConnectionError("made-up outage")
        return original_publish(messages)

    states = []
    status = site.status("publish")
    original_publish = site.topic.publish
    monkeypatch.setattr(site.topic, "publish", fail_on_third_call)
    with pytest.raises(ConnectionError):
        publish(
            create_capture_lines_df(spark, *[csv_line(flow())] * 80),
            site.topic,
            report_every=30,
            status=status,
        )
    assert (
        0
        == states[0]["sent"]
        < states[1]["sent"]
        < states[2]["sent"]
        < states[2]["total"]
        == 80
    )
    assert status.latest_version()[1] == states[2] | {
        "state": "failed",
        "error": "made-up outage",
    }


def test_producer_timestamps_advance_during_pass(spark, medium_dir):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    progress_rows = (
        publish_progress_report(spark, medium_dir, every=600).orderBy("sent").collect()
    )
    total = run_sql(
        medium_dir, f"WITH {common_sql.LINES_CTE} SELECT line_no FROM good_lines"
    ).num_rows
    assert [row[:4] for row in progress_rows] == [
        (600, total, False, 600),
        (1200, total, False, 600),
        (total, total, True, total - 1200),
    ]
    timestamps = [
        start_time,
        *(timestamp for row in progress_rows for timestamp in row[4:6]),
        datetime.now(timezone.utc).replace(tzinfo=None),
    ]
    assert timestamps == sorted(timestamps)
    assert all(row.distinct_times > row.messages / 2 for row in progress_rows)

"""Generators for small tables of mostly edge-case rows. All values, including malformed text, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from random import Random

from flowsieve.schemas import FLOW, MESSAGE_FIELDS, NUMERIC_FEATURES
from tests import builders
from tests.builders import Row

PROTOCOLS = (
    "tcp",
    "tcp",
    "tcp",
    "udp",
    "TCP",
    " tcp",
    "06",
    "6",
    "",
    "ip/in=ip",
    "é" * 32,
    "p" * 33,
    "null",
)
# The last two values sort differently by code point than by UTF-16 code unit.
SERVICES = (
    "http",
    "-",
    "",
    "a,b",
    'say "hi"',
    "back\\slash",
    "%s",
    "x" * 1800,
    "NaN",
    "～",
    "\U0001f600",
)
CATEGORIES = (
    "Normal",
    "Normal",
    "DoS",
    "Worms",
    "Fuzzers",
    " Fuzzers",
    "normal",
    "Backdoors",
    "UNKNOWN",
)
PRODUCER_TIMESTAMPS = (
    "2025-03-09T02:30:00Z",
    "2025-03-09T02:30:00.5+00:00",
    "2025-03-09T08:00:00.123456+05:30",
    "2025-03-08T23:59:59.999999-03:00",
    "1969-12-31T23:59:59.9995Z",
    "2025-02-30T00:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09 02:30:00Z",
    "2025-03-09T02:30:00",
    "2025-03-09T02:30:00Z\n",
    "",
    None,
)
INVALID_FLOW_PAYLOADS = (
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    "plain text",
    '{"Proto": "tcp"}',
    '{"flow": {"proto": "tcp"}}',
)
EDGE_CASE_JSON_NUMBERS = (
    None,
    "12",
    "NaN",
    "",
    False,
    [1],
    {"value": 1},
    12.0,
    12.5,
    2**31,
    2**63,
    -(2**31),
    math.nan,
)
EDGE_CASE_CSV_NUMBERS = (
    "",
    "3.0",
    "+7",
    "-0",
    "007",
    "3.5",
    "1e3",
    ".5",
    "NaN",
    " 1",
    "1d",
    "0x1",
    "2147483648",
    "9" * 20,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    rng = Random(seed)
    return {
        "flow_messages": _generate_messages(rng),
        "flow_csv_lines": _generate_capture_lines(rng),
        "labeled_flows": _add_skewed_duplicates(
            rng, [_generate_labeled_flow(rng) for _ in range(200)]
        ),
        "predicted_flows": _add_skewed_duplicates(
            rng, [_generate_prediction_record(rng, 3 * i - 9) for i in range(200)]
        ),
        "label_map": builders.LABEL_MAP,
        "normal_logs": _add_skewed_duplicates(
            rng, [_generate_normal_record(rng) for _ in range(200)]
        ),
        "harmful_logs": [
            _generate_harmful_record(rng, log_id)
            for log_id in ("", " 1", *map(str, range(300)))
        ],
        "alert_attempts": _add_skewed_duplicates(
            rng, [_generate_attempt(rng, i) for i in range(300)]
        ),
    }


def _add_skewed_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    """Duplicate 20 random rows, repeat the first until it is about a third of the table, then shuffle."""
    skewed_rows = [*rows, *rng.sample(rows, 20), *[rows[0]] * (len(rows) // 2)]
    return rng.sample(skewed_rows, len(skewed_rows))


def _generate_timestamp(rng: Random) -> datetime:
    """Generate a timestamp likely to tie with others or fall within a microsecond of an hour or five-minute boundary."""
    hours = rng.choice((0, 1, 2, 2, 3, 23, 24, 26, 26, 27, 75))
    minutes = rng.choice((0, 0, 5, 10, 17))
    return builders.at(
        hours=hours, minutes=minutes, microseconds=rng.choice((-1, 0, 0, 1))
    )


def _generate_log_id(rng: Random) -> str:
    return rng.choice(
        (
            "0",
            "0",
            "",
            f"{rng.randrange(9)}-1750000000",
            *map(str, rng.sample(range(80), 3)),
        )
    )


def _flow(rng: Random) -> Row:
    return builders.flow(
        id=rng.choice((None, 1, 2, 2**40)),
        dur=rng.choice((0.0, -1.5, 0.25, 60.0, rng.random())),
        proto=rng.choice(PROTOCOLS),
        service=rng.choice(SERVICES),
        sbytes=rng.choice((0, 100, 2**40, rng.randrange(5000))),
        smean=rng.randrange(-5, 50),
        attack_cat=rng.choice(CATEGORIES),
        label=rng.choice((0, 1, 1, 2, None)),
    )


def _generate_labeled_flow(rng: Random) -> Row:
    column = rng.choice((*FLOW, *["proto", "attack_cat", "id"] * 10))
    missing_value = (
        math.nan if FLOW[column] == "double" and rng.random() < 0.5 else None
    )
    return _flow(rng) | ({column: missing_value} if rng.random() < 0.5 else {})


def _generate_record(rng: Random) -> Row:
    timestamps = {
        "ingestion_time": _generate_timestamp(rng),
        "producer_timestamp": rng.choice(PRODUCER_TIMESTAMPS),
    }
    return (
        _flow(rng)
        | timestamps
        | {"log_id": None if rng.random() < 0.1 else _generate_log_id(rng)}
    )


def _generate_normal_record(rng: Random) -> Row:
    row = builders.normal(**_generate_record(rng))
    return row | rng.choice(
        ({}, {}, {}, {}, {"proto": None}, {"threat_label": "DoS", "severity": "HIGH"})
    )


def _generate_harmful_record(rng: Random, log_id: str) -> Row:
    return builders.harmful(
        **_generate_record(rng) | {"log_id": log_id},
        threat_label=rng.choice(("DoS", "DoS", "DoS", "L" * 33, *CATEGORIES)),
        severity=rng.choice(("HIGH", "HIGH", "HIGH", "MEDIUM", "LOW", "high")),
        alerted=rng.random() < 0.3,
    )


def _generate_prediction_record(rng: Random, arrival_no: int) -> Row:
    prediction = rng.choice((-1, 0, 1, 1, 1, 2, 2, 3, 4, 5, 2**33))
    return _generate_record(rng) | {
        "arrival_no": arrival_no,
        "batch_id": arrival_no // 50,
        "prediction": prediction,
    }


def _generate_attempt(rng: Random, attempt_id: int) -> Row:
    outcome = rng.choice(("sent", "logged", "failed", "failed", "failed", "SENT"))
    error = rng.choice((None, "", "refused\nby the server"))
    return builders.make_attempt(
        attempt_id,
        _generate_log_id(rng),
        outcome,
        _generate_timestamp(rng),
        error_text=error,
    )


def _generate_message_value(rng: Random) -> str | None:
    fields = _flow(rng) | {
        "log_id": rng.choice((0, 7, "7-1", None)),
        "producer_timestamp": builders.SENT_AT,
    }
    dropped_field = rng.choice(list(MESSAGE_FIELDS))
    mistyped_fields = {
        name: rng.choice(EDGE_CASE_JSON_NUMBERS)
        for name in rng.sample(("id", "label", *NUMERIC_FEATURES), 3)
    }
    payload = json.dumps(fields)
    return rng.choice(
        (
            payload,
            json.dumps(fields, indent=1, sort_keys=True, ensure_ascii=False),
            json.dumps(fields | mistyped_fields),
            json.dumps(fields | mistyped_fields, separators=(",", ":")),
            json.dumps(
                fields
                | {
                    "swin": 255.0,
                    "spkts": 4.0,
                    "stcpb": -3.0,
                    "service": '"dwin": 1.0,',
                }
            ),
            json.dumps(
                fields
                | {
                    "proto": rng.choice((6, True, None)),
                    "state": None,
                    "attack_cat": None,
                }
            ),
            json.dumps(
                fields | {"Proto": "udp", "": None, "nested": {"dur": 9, "other": 1}}
            ),
            json.dumps(
                {name: value for name, value in fields.items() if name != dropped_field}
            ),
            rng.choice(
                (
                    payload[:-1],
                    payload[: len(payload) // 2],
                    f"[{payload}]",
                    *INVALID_FLOW_PAYLOADS,
                )
            ),
        )
    )


def _generate_messages(rng: Random) -> list[Row]:
    pairs = [
        (rng.choice((None, "", "0", "0", "1")), _generate_message_value(rng))
        for _ in range(300)
    ]
    offsets = rng.sample(
        [*range(200), *range(2**16 - 100, 2**16 + 100), *range(2**40, 2**40 + 200)], 470
    )
    return [
        builders.make_message(
            offset,
            value,
            msg_key=key,
            msg_partition=rng.choice((0, 0, 0, 5)),
            msg_time=_generate_timestamp(rng),
        )
        for offset, (key, value) in zip(
            offsets, _add_skewed_duplicates(rng, pairs), strict=True
        )
    ]


def _generate_csv_line(rng: Random) -> str:
    valid_line = builders.csv_line(_flow(rng))
    edge_case_line = builders.csv_line(
        _flow(rng)
        | {rng.choice(NUMERIC_FEATURES[:8]): rng.choice(EDGE_CASE_CSV_NUMBERS)}
    )
    quoted_line = ",".join(f'"{value}"' for value in builders.flow(dpkts="").values())
    irregular_line = rng.choice(
        (
            "",
            "," * 44,
            builders.HEADER,
            quoted_line,
            f"{valid_line},",
            valid_line.rpartition(",")[0],
        )
    )
    return rng.choice((valid_line, edge_case_line, edge_case_line, irregular_line))


def _generate_capture_lines(rng: Random) -> list[Row]:
    row_counts = {
        "big.csv": 300,
        "BIG.csv": 20,
        "dir/a=b é.csv": 3,
        "header_only.csv": 0,
    }
    files = (
        builders.capture(name, [_generate_csv_line(rng) for _ in range(row_count)])
        for name, row_count in row_counts.items()
    )
    lines = [line for file in files for line in file]
    return rng.sample(lines, len(lines))

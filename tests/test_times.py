"""Tests for timestamp functions, which must not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from flowsieve.functions import times
from flowsieve.session import create_small_dataframe

EPOCH = datetime(1970, 1, 1)
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 0, 123999),
    datetime(2025, 11, 2, 1, 59, 59, 500000),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
]


def test_timestamp_truncation_and_formatting_match_python(spark):
    time_col = col("time")
    bucket_width = timedelta(minutes=5)
    result_df = create_small_dataframe(
        spark, [[ts] for ts in EDGE_CASE_TIMESTAMPS], {"time": "timestamp_ntz"}
    ).select(
        times.hour_start("time"),
        times.truncate_to_millis(time_col),
        times.format_millis(time_col),
        times.time_bucket(time_col, bucket_width),
        times.seconds_between(times.timestamp_literal(EPOCH), time_col),
    )
    assert result_df.collect() == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.replace(microsecond=ts.microsecond // 1000 * 1000),
            ts.isoformat(" ", "milliseconds"),
            (ts - EPOCH) // bucket_width,
            (ts - EPOCH).total_seconds(),
        )
        for ts in EDGE_CASE_TIMESTAMPS
    ]


def test_parse_instant_accepts_only_valid_timestamps_with_time_zone(spark):
    expected = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T08:00:00.000001+05:30": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2024-02-29T23:45:00.5-00:30": datetime(2024, 3, 1, 0, 15, 0, 500000),
        "2025-02-29T00:00:00Z": None,
        "2025-03-09T02:30:60Z": None,
        "2025-03-09T02:30:00.1234567Z": None,
        "2025-03-09T02:30:00+0100": None,
        "2025-03-09T02:30:00": None,
        " 2025-03-09T02:30:00Z": None,
        "": None,
    }
    input_df = create_small_dataframe(
        spark, [[text] for text in expected], {"text": "string"}
    )
    assert (
        dict(input_df.select("text", times.parse_instant("text")).collect()) == expected
    )

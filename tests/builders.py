"""Synthetic row builders with default values, so that tests only specify the fields they care about."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowsieve.model.forest import ForestParams
from flowsieve.schemas import FLOW, NUMERIC_FEATURES, RECORD, Schema
from flowsieve.session import create_small_dataframe
from flowsieve.sources.inputs import TABLES

Row = dict[str, Any]

START = datetime(2025, 3, 9)
SENT_AT = "2025-03-09T00:00:00+00:00"
HEADER = ",".join(FLOW)
LABELS = ("Generic", "Normal", "DoS", "Fuzzers", "normal", "Worms")
LABEL_MAP = [
    {"label_index": index, "threat_label": label} for index, label in enumerate(LABELS)
]
SMALL_FOREST = ForestParams(num_trees=3, max_depth=3)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**since_start: float) -> datetime:
    return START + timedelta(**since_start)


def _make_numeric_features(value: int) -> Row:
    return {
        name: float(value) if FLOW[name] == "double" else value
        for name in NUMERIC_FEATURES
    }


def flow(**changes: Any) -> Row:
    defaults = {
        "id": 1,
        "proto": "tcp",
        "service": "http",
        "state": "FIN",
        "attack_cat": "Normal",
        "label": 0,
    }
    return dict.fromkeys(FLOW) | _make_numeric_features(1) | defaults | changes


def make_separable_flow(category: str, **changes: Any) -> Row:
    """Build a flow in which every numeric feature uniquely identifies the category."""
    return flow(
        **_make_numeric_features(100 * LABELS.index(category))
        | {"attack_cat": category}
        | changes
    )


def make_training_flows(**counts: int) -> list[Row]:
    counts = counts or {"Normal": 60, "DoS": 40, "Fuzzers": 20}
    return [
        make_separable_flow(category, id=i)
        for category, count in counts.items()
        for i in range(count)
    ]


def csv_line(values: Mapping[str, Any]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values.values())
    return buffer.getvalue()


def capture(file_name: str, lines: Iterable[str]) -> list[Row]:
    numbered_lines = enumerate([HEADER, *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def make_payload(values: Row | None = None, **changes: Any) -> str:
    return json.dumps(
        {"log_id": 0, "producer_timestamp": SENT_AT} | (values or flow()) | changes
    )


def make_message(offset: int, value: str | None, **changes: Any) -> Row:
    defaults = {
        "msg_partition": 0,
        "msg_time": at(seconds=offset % 86_400),
        "msg_key": str(offset),
    }
    return defaults | {"msg_offset": offset, "msg_value": value} | changes


def _make_record(**changes: Any) -> Row:
    defaults = flow(log_id="0", ingestion_time=START, producer_timestamp=SENT_AT)
    return {name: defaults[name] for name in RECORD} | changes


def normal(**changes: Any) -> Row:
    return (
        _make_record(
            threat_label="Normal", severity="NONE", is_harmful=False, alerted=False
        )
        | changes
    )


def harmful(log_id: str | None, **changes: Any) -> Row:
    return (
        _make_record(
            log_id=log_id,
            threat_label="DoS",
            severity="HIGH",
            is_harmful=True,
            alerted=False,
        )
        | changes
    )


def predicted(arrival_no: int, predicted_label: str, **changes: Any) -> Row:
    defaults = _make_record(
        log_id=str(arrival_no), id=arrival_no, arrival_no=arrival_no, batch_id=0
    )
    return defaults | {"prediction": LABELS.index(predicted_label)} | changes


def make_attempt(
    attempt_id: int,
    log_id: str,
    outcome: str,
    attempted_at: datetime = START,
    **changes: Any,
) -> Row:
    row = {
        "attempt_id": attempt_id,
        "log_id": log_id,
        "attempted_at": attempted_at,
        "outcome": outcome,
    }
    return row | {"error_text": None} | changes


def create_dataframe(
    spark: SparkSession, rows: Iterable[Row], schema: Schema
) -> DataFrame:
    return create_small_dataframe(
        spark, [[row[name] for name in schema] for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def write_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, and large ones are split into part files."""
    for name, schema in TABLES.items():
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in schema.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        path = data_dir / f"{name}.parquet"
        if table.num_rows <= 100:
            pq.write_table(table, path)
            continue
        path.mkdir()
        for part, batch in enumerate(
            table.to_batches(max_chunksize=table.num_rows // 3 + 1)
        ):
            pq.write_table(
                pa.Table.from_batches([batch]), path / f"part-{part}.parquet"
            )
    return str(data_dir)

"""Queries that load, inspect and publish CSV captures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.deployment import Deployment
from flowsieve.jobs.ingestion import load_captures
from flowsieve.jobs.publishing import publish, publish_passes
from flowsieve.operators.captures import infer_types, summarize_publish_progress
from flowsieve.operators.messages import decode
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import read_repartitioned_lines
from flowsieve.schemas import FLOW, LINE_ID
from flowsieve.sources.inputs import read_table
from flowsieve.sources.topics import Topic

REPLAY_TIMES = tuple(
    datetime.fromtimestamp(1_750_000_000, timezone.utc) + timedelta(hours=hours)
    for hours in range(3)
)


def load_flow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captures and return each data line as a typed flow or with its quarantine status."""
    captures = Deployment.scratch(spark).captures
    load_captures(read_repartitioned_lines(spark, data_dir), captures)
    return captures.read().drop("line_text")


LOAD_FLOW_CSV_SQL = f"""
    WITH {sql.LINES_CTE}
    SELECT file_name, line_no, status,
           {sql.comma_join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in FLOW)}
    FROM typed_lines
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each capture file's column types and compare them with the declared schema."""
    return infer_types(read_table(spark, data_dir, "flow_csv_lines"))


INFER_CSV_SCHEMA_SQL = rf"""
    WITH {sql.LINES_CTE},
    cells AS (
        SELECT file_name, unnest({list(FLOW)}) AS column_name,
               unnest({list(FLOW.values())}) AS declared_type, unnest(fields) AS field
        FROM split_lines
        ANTI JOIN (FROM flow_csv_lines WHERE line_no = 1) USING (file_name, line_text)
        WHERE len(fields) = 45),
    widths AS (
        SELECT file_name, column_name, declared_type, count(*) FILTER (field = '') AS empty_fields,
               coalesce(max(CASE
                   WHEN field = '' THEN NULL
                   WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) NOTNULL THEN 1
                   WHEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) NOTNULL THEN 2
                   WHEN regexp_full_match(field, '{sql.DOUBLE_PATTERN}') THEN 3
                   ELSE 4 END), 4) AS width
        FROM cells GROUP BY ALL)
    SELECT file_name, column_name, ['int', 'bigint', 'double', 'string'][width] AS inferred_type,
           declared_type, empty_fields,
           width > list_position(['int', 'bigint', 'double', 'string'], declared_type) AS too_wide
    FROM widths
"""


def _read_published_messages(topic: Topic, fields: Sequence[str]) -> DataFrame:
    """Read a topic's messages, decoding ``fields`` and adding the source file name and line number."""
    source_cols = {
        name: col("msg_headers")[name].cast(dtype) for name, dtype in LINE_ID.items()
    }
    return decode(topic.read(), fields).withColumns(source_cols)


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid capture line and return the topic's messages with selected fields decoded."""
    topic = Deployment.scratch(spark).topic
    publish(read_repartitioned_lines(spark, data_dir), topic)
    fields = [
        "log_id",
        "id",
        "dur",
        "proto",
        "service",
        "dpkts",
        "sbytes",
        "attack_cat",
    ]
    return _read_published_messages(topic, fields).select(
        *LINE_ID, "msg_key", "msg_value", *fields
    )


def publish_progress_report(
    spark: SparkSession, data_dir: str, every: int = 5_000
) -> DataFrame:
    """Publish the captures and report progress at intervals of ``every`` messages, using producer timestamps."""
    deployment = Deployment.scratch(spark)
    publish(
        read_repartitioned_lines(spark, data_dir),
        deployment.topic,
        every,
        deployment.status("publish"),
    )
    return summarize_publish_progress(
        decode(deployment.topic.read(), ["producer_timestamp"]), every
    )


def publish_replay_loop(
    spark: SparkSession, data_dir: str, pass_times: Sequence[datetime] = REPLAY_TIMES
) -> DataFrame:
    """Replay the captures in several passes, each with distinct keys, and return the topic's messages."""
    topic = Deployment.scratch(spark).topic
    publish_passes(read_repartitioned_lines(spark, data_dir), topic, pass_times)
    fields = ["log_id", "producer_timestamp", "id", "proto", "sbytes"]
    pass_no = col("msg_headers")["pass_no"].cast("int").alias("pass_no")
    return _read_published_messages(topic, fields).select(
        pass_no, *LINE_ID, "msg_key", *fields
    )


PUBLISH_REPLAY_LOOP_SQL = f"""
    WITH {sql.LINES_CTE},
    passes AS (
        SELECT *, 1750000000 + 3600 * (pass_no - 1) AS sent_second
        FROM (SELECT *, unnest([1, 2, 3]) AS pass_no FROM good_lines))
    SELECT pass_no, file_name, line_no, row_index || '-' || sent_second AS msg_key, msg_key AS log_id,
           strftime(make_timestamp(sent_second * 1000000::BIGINT), '%Y-%m-%dT%H:%M:%S+00:00')
               AS producer_timestamp,
           id, proto, sbytes
    FROM passes
"""

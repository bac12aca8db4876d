"""Queries on the raw message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.deployment import Deployment
from flowsieve.functions.flows import is_scorable
from flowsieve.jobs.ingestion import quarantine_messages
from flowsieve.operators import topic_health
from flowsieve.operators.messages import clean, repair_missing_features
from flowsieve.operators.sketches import frequent_values
from flowsieve.plans import common_sql as sql
from flowsieve.plans.common import read_decoded_messages, read_repartitioned_messages
from flowsieve.schemas import (
    MESSAGE,
    MESSAGE_FIELDS,
    MESSAGE_ID,
    NUMERIC_FEATURES,
    REQUIRED_FEATURES,
)
from flowsieve.sources.inputs import read_stored_flows, read_table

_FLOW_COLUMNS = (*MESSAGE_ID, "ingestion_time", *MESSAGE_FIELDS)


def parse_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a typed flow, with nulls for malformed messages or fields."""
    return read_decoded_messages(spark, data_dir).select(*_FLOW_COLUMNS)


PARSE_FLOW_MESSAGES_SQL = (
    f"WITH {sql.DECODED_CTE} SELECT {sql.comma_join(_FLOW_COLUMNS)} FROM decoded"
)


def clean_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flows without a protocol, fill in defaults and flag the flows that the model can score."""
    flows = clean(read_decoded_messages(spark, data_dir))
    return flows.select(*_FLOW_COLUMNS, is_scorable().alias("scorable"))


CLEAN_FLOW_MESSAGES_SQL = f"WITH {sql.DECODED_CTE} SELECT * FROM cleaned"


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unscorable messages with a rejection reason and return the quarantine table."""
    quarantine = Deployment.scratch(spark).quarantine
    quarantine_messages(read_repartitioned_messages(spark, data_dir), quarantine)
    return quarantine.read()


_MISSING_FEATURE_NAMES = sql.comma_join(
    f"if({sql.missing(name)}, '{name}', NULL)" for name in REQUIRED_FEATURES
)
MESSAGE_QUARANTINE_SQL = f"""
    WITH {sql.DECODED_CTE}
    SELECT {sql.comma_join(MESSAGE)},
           CASE WHEN object IS NULL THEN 'not_an_object' WHEN proto IS NULL THEN 'no_proto'
                ELSE 'missing_feature' END AS reason,
           CASE WHEN proto IS NOT NULL THEN concat_ws(',', {_MISSING_FEATURE_NAMES}) END AS missing_features
    FROM decoded WHERE NOT {sql.IS_SCORABLE}
"""


def recover_unscorable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair flows with missing features so that the model can score them."""
    flows = repair_missing_features(read_decoded_messages(spark, data_dir))
    return flows.select(*_FLOW_COLUMNS, "restored_fields", "zero_filled")


_RESTORED_FIELDS = {
    name: rf"""CASE WHEN kinds[{index}] = 'DOUBLE' THEN
               try_cast(regexp_extract(texts[{index}], '^(-?\d+)\.0$', 1) AS {dtype}) END"""
    for index, (name, dtype) in enumerate(MESSAGE_FIELDS.items(), start=1)
    if dtype in ("int", "bigint")
}
RECOVER_UNSCORABLE_FLOWS_SQL = f"""
    WITH {sql.DECODED_CTE},
    restored AS (
        SELECT * REPLACE ({sql.comma_join(f"coalesce({n}, {expr}) AS {n}" for n, expr in _RESTORED_FIELDS.items())}),
               list_count([{sql.comma_join(_RESTORED_FIELDS.values())}])::INT AS restored_fields
        FROM decoded WHERE proto IS NOT NULL AND NOT {sql.IS_SCORABLE})
    SELECT msg_partition, msg_offset, ingestion_time, {sql.cleaned_fields(NUMERIC_FEATURES)}, restored_fields,
           {" + ".join(f"{sql.missing(name)}::INT" for name in REQUIRED_FEATURES)} AS zero_filled
    FROM restored
"""


def message_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null, mistyped, NaN and valid values per schema field."""
    return topic_health.field_quality(read_repartitioned_messages(spark, data_dir))


MESSAGE_FIELD_QUALITY_SQL = f"WITH {sql.DECODED_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, count(*) FILTER (kinds[{index}] IS NULL) AS absent,
           count(*) FILTER (kinds[{index}] = 'NULL') AS json_null,
           count(*) FILTER (kinds[{index}] != 'NULL' AND {name} IS NULL) AS mistyped,
           count(*) FILTER ({f"isnan({name})" if dtype == "double" else "false"}) AS nan_values,
           count({name}) - nan_values AS valid
    FROM decoded WHERE object IS NOT NULL
    """ for index, (name, dtype) in enumerate(MESSAGE_FIELDS.items(), start=1))


def unknown_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON fields that producers send but that are dropped because they are not in the flow schema."""
    return topic_health.unknown_fields(read_table(spark, data_dir, "flow_messages"))


UNKNOWN_MESSAGE_FIELDS_SQL = f"""
    WITH {sql.DECODED_CTE}
    SELECT field_name, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM (SELECT msg_time, unnest(json_keys(object)) AS field_name FROM objects)
    WHERE field_name NOT IN {tuple(MESSAGE_FIELDS)} GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per topic partition, which the streaming jobs skip silently."""
    return topic_health.offset_gaps(read_table(spark, data_dir, "flow_messages"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_offsets,
           lag(msg_time) OVER by_offset AS time_before, msg_time AS time_after
    FROM flow_messages WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY missing_offsets > 0
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic partition's hourly load, share of messages and most frequent key."""
    return topic_health.partition_load(read_table(spark, data_dir, "flow_messages"))


TOPIC_PARTITION_LOAD_SQL = """
    WITH keyed AS (
        SELECT *, date_trunc('hour', msg_time) AS hour_start,
               count(msg_key) OVER (PARTITION BY hour_start, msg_partition, msg_key) AS key_messages
        FROM flow_messages)
    SELECT hour_start, msg_partition, count(*) AS messages,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
           messages / sum(messages) OVER (PARTITION BY hour_start) AS hour_share,
           first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
           max(key_messages) AS top_key_messages
    FROM keyed GROUP BY hour_start, msg_partition
"""


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes in which no flow was ingested into either store."""
    return topic_health.find_outages(read_stored_flows(spark, data_dir))


INGESTION_OUTAGES_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT lag(ingestion_time) OVER (ORDER BY ingestion_time) AS silent_since, ingestion_time AS resumed_at,
           (epoch_us(resumed_at) - epoch_us(silent_since)) / 1e6 AS silent_seconds
    FROM stored QUALIFY silent_seconds > 1800
"""


def ingestion_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly producer-to-ingestion lag statistics for the stored flows."""
    return topic_health.hourly_lag(read_stored_flows(spark, data_dir))


INGESTION_LAG_HOURLY_SQL = f"""
    WITH {sql.STORED_CTE},
    lags AS (
        SELECT date_trunc('hour', ingestion_time) AS ingestion_hour,
               (epoch_us(ingestion_time) - {sql.PRODUCER_MICROS}) / 1e6 AS lag
        FROM stored)
    SELECT ingestion_hour, count(*) AS flows, count(*) - count(lag) AS unreadable,
           count(*) FILTER (lag < 0) AS clock_ahead, avg(lag) AS avg_lag_seconds,
           {sql.percentile("lag", 95)} AS p95_lag_seconds, max(lag) AS max_lag_seconds
    FROM lags GROUP BY ingestion_hour
"""


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that cause partition skew: those with an estimated 0.1% or more of keyed messages."""
    hot_keys = frequent_values(
        read_table(spark, data_dir, "flow_messages"), "msg_key", share=0.001
    )
    return hot_keys.toDF("msg_key", "estimated_messages", "keyed_messages")

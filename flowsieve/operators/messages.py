"""Decode and clean raw topic messages into flows that the classifier can score."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from flowsieve.functions.expressions import count_true, prevent_inlining
from flowsieve.functions.flow_json import (
    decode_flow,
    decode_lenient_integers,
    parse_top_level_entries,
)
from flowsieve.functions.flows import any_missing, is_scorable
from flowsieve.schemas import (
    BASIC_MEASURES,
    MESSAGE,
    MESSAGE_FIELDS,
    REQUIRED_FEATURES,
    columns_of_type,
)

# Defaults used to fill missing values during cleaning.
DEFAULTS = dict.fromkeys(BASIC_MEASURES, 0) | {
    "service": "-",
    "state": "UNKNOWN",
    "attack_cat": "Normal",
}


def decode(messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS) -> DataFrame:
    """Add ``ingestion_time`` and the given JSON fields to each message. No message is dropped."""
    decoded = prevent_inlining(decode_flow(col("msg_value"), fields))
    return (
        messages.select(
            "*", col("msg_time").alias("ingestion_time"), decoded.alias("_flow")
        )
        .select("*", "_flow.*")
        .drop("_flow")
    )


def clean(flows: DataFrame) -> DataFrame:
    """Drop flows without a protocol, and fill null or NaN with the defaults. This is idempotent."""
    existing_cols = set(flows.columns)
    defaults = {
        name: value for name, value in DEFAULTS.items() if name in existing_cols
    }
    return flows.filter(col("proto").isNotNull()).fillna(defaults)


def scorable(flows: DataFrame) -> DataFrame:
    """Filter to the decoded flows that can be scored, and clean them."""
    return clean(flows.filter(is_scorable()))


def find_unscorable_messages(flows: DataFrame) -> DataFrame:
    """Return the messages whose flows cannot be scored, with ``reason`` and ``missing_features``."""
    has_proto = col("proto").isNotNull()
    reason = (
        when(has_proto, "missing_feature")
        .when(parse_top_level_entries(col("msg_value")).isNull(), "not_an_object")
        .otherwise("no_proto")
    )
    missing_features = concat_ws(
        ",", *(when(any_missing([name]), name) for name in REQUIRED_FEATURES)
    )
    return flows.filter(~is_scorable()).select(
        *MESSAGE,
        reason.alias("reason"),
        when(has_proto, missing_features).alias("missing_features"),
    )


def repair_missing_features(flows: DataFrame) -> DataFrame:
    """Repair decoded flows that have a protocol but are missing a feature, so they can be scored.

    A publisher that stores integers in a floating-point column writes values like ``255.0``. Lenient
    parsing recovers these (``restored_fields``), and features still missing are set to 0 (``zero_filled``).
    Only this small subset of messages is parsed again.
    """
    integer_cols = columns_of_type(MESSAGE_FIELDS, "int", "bigint")
    restored_count = count_true(
        expr(f"{name} IS NULL AND _lenient.{name} IS NOT NULL") for name in integer_cols
    )
    return (
        flows.filter(col("proto").isNotNull() & ~is_scorable())
        .withColumn(
            "_lenient", prevent_inlining(decode_lenient_integers(col("msg_value")))
        )
        .withColumn("restored_fields", restored_count)
        .withColumns({name: col(f"_lenient.{name}") for name in integer_cols})
        .drop("_lenient")
        .withColumn(
            "zero_filled", count_true(any_missing([name]) for name in REQUIRED_FEATURES)
        )
        .transform(clean)
        .fillna(0, subset=list(REQUIRED_FEATURES))
    )

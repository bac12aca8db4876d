"""Column expressions for encoding and decoding JSON flow messages."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from flowsieve.schemas import FLOW, MESSAGE_FIELDS, to_ddl, columns_of_type

_OPTIONS = {"allowSingleQuotes": "false"}
_CORRUPT_RECORD_COLUMN = "_damaged"

# Spark's parser accepts quoted "NaN" and "Infinity" as doubles although it rejects other quoted numbers,
# and it adds quotes to a bare NaN read into a string field. To distinguish the two cases at any nesting
# depth, a sentinel is appended to originally quoted literals before parsing and removed afterwards.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "INF")
_SENTINEL = "\ufdd0"
_QUOTED_NON_FINITE = rf'({"|".join(_NON_FINITE_LITERALS)})(?=["\\{_SENTINEL}])'
_ESCAPED_NON_FINITE = rf'({"|".join(_NON_FINITE_LITERALS)}){_SENTINEL}'


def _key_pattern_for_type(data_type: str) -> str:
    return rf'("(?:{"|".join(columns_of_type(MESSAGE_FIELDS, data_type))})"\s*:\s*)'


_QUOTED_INFINITY = _key_pattern_for_type("double") + '"(-?)Infinity"'
_INTEGER_AS_FLOAT = r"(:\s*-?\d+)\.0(?=\s*[,}])"


def decode_flow(value: Column, fields: Iterable[str] = MESSAGE_FIELDS) -> Column:
    """Decode the given fields into a struct. A type mismatch nulls only the affected field.

    All fields are null if the input is not a single well-formed JSON object.
    """
    schema = {name: MESSAGE_FIELDS[name] for name in fields}
    has_non_finite = functools.reduce(
        operator.or_, map(value.contains, _NON_FINITE_LITERALS)
    )
    escaped = when(
        has_non_finite, regexp_replace(value, _QUOTED_NON_FINITE, f"$1{_SENTINEL}")
    ).otherwise(value)
    parsed = from_json(
        escaped,
        to_ddl(schema | {_CORRUPT_RECORD_COLUMN: "string"}),
        _OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def validate_and_unescape(flow: Column) -> Column:
        unescaped = flow.dropFields(_CORRUPT_RECORD_COLUMN)
        for name in columns_of_type(schema, "string"):
            unescaped = unescaped.withField(name, _unescape_non_finite(flow[name]))
        # The parser returns partial results on error, so revalidate the JSON only for corrupt records.
        return when(
            flow[_CORRUPT_RECORD_COLUMN].isNull() | _is_json_object(value), unescaped
        )

    return transform(array(parsed), validate_and_unescape)[0]


def _unescape_non_finite(text: Column) -> Column:
    unescaped = regexp_replace(
        replace(text, lit('"NaN"'), lit("NaN")), _ESCAPED_NON_FINITE, "$1"
    )
    return when(text.contains("NaN") | text.contains(_SENTINEL), unescaped).otherwise(
        text
    )


def _is_json_object(value: Column) -> Column:
    return json_object_keys(regexp_replace(value, "NaN|Infinity", "0")).isNotNull()


def decode_lenient_integers(value: Column) -> Column:
    """Decode only the integer fields, also accepting float notation such as ``255.0``."""
    normalized = regexp_replace(value, _INTEGER_AS_FLOAT, "$1")
    return decode_flow(normalized, columns_of_type(MESSAGE_FIELDS, "int", "bigint"))


def parse_top_level_entries(value: Column) -> Column:
    """Parse top-level keys and values into a string map; null unless the input is a single JSON object."""
    return when(
        _is_json_object(value), from_json(value, "map<string,string>", _OPTIONS)
    )


def encode_flow(log_id: Column, producer_timestamp: Column) -> Column:
    """Serialize the flow columns, ``log_id`` and ``producer_timestamp`` to JSON, writing NaN as null."""
    flow_cols = (
        expr(f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name)
        for name, data_type in FLOW.items()
    )
    record = struct(
        *flow_cols,
        log_id.alias("log_id"),
        producer_timestamp.alias("producer_timestamp"),
    )
    payload = to_json(record, {"ignoreNullFields": "false"})
    # JSON has no infinity literal, but a number that overflows a double is parsed back as infinity.
    has_infinity = expr(
        " OR ".join(
            f"abs({name}) = double('Infinity')"
            for name in columns_of_type(FLOW, "double")
        )
    )
    with_overflow_literals = regexp_replace(payload, _QUOTED_INFINITY, r"$1$2\1e999")
    return when(has_infinity, with_overflow_literals).otherwise(payload)

"""Column expressions for parsing CSV flow captures.

Spark's CSV reader cannot distinguish missing fields from malformed numbers, trims numbers, accepts
``1d`` as a double and rejects the ``3.0`` that many tools write for an integer. This module therefore
splits lines into string fields and casts them explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

TYPES_BY_WIDTH = ("int", "bigint", "double", "string")

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_DIGITS = r"[+-]?\d++"
_INTEGER = rf"{_DIGITS}(?:\.0)?"
_DOUBLE = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Whitespace is preserved and backslashes are literal."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(_full_match(field, _QUOTED), unquoted).otherwise(field)


def is_well_formed(line: Column, data_types: Iterable[str]) -> Column:
    """Check in a single regex match that a line has one field per type, each empty or in that type's format."""

    def build_field_pattern(data_type: str) -> str:
        number_pattern = _DOUBLE if data_type == "double" else _INTEGER
        return (
            _FIELD_AND_COMMA
            if data_type == "string"
            else f'(?:{number_pattern}|"(?:{number_pattern})?"|),'
        )

    return _full_match(
        concat(line, lit(",")),
        "".join(f"(?>{build_field_pattern(data_type)})" for data_type in data_types),
    )


def cast_field(field: str, data_type: str) -> Column:
    """Cast a field of a well-formed line to the given type; null if it is empty or out of range."""
    value_sql = (
        f"substring_index({field}, '.', 1)" if data_type in ("int", "bigint") else field
    )
    return expr(f"if({field} = '', NULL, try_cast({value_sql} AS {data_type}))")


def narrowest_type(field: Column) -> Column:
    """Infer a field's narrowest type as an index into ``TYPES_BY_WIDTH``; null if the field is empty."""
    as_bigint = field.try_cast("bigint")
    integer_type_index = (
        when(as_bigint.between(-(2**31), 2**31 - 1), TYPES_BY_WIDTH.index("int"))
        .when(as_bigint.isNotNull(), TYPES_BY_WIDTH.index("bigint"))
        .otherwise(TYPES_BY_WIDTH.index("double"))
    )
    return (
        when(_full_match(field, _DIGITS), integer_type_index)
        .when(_full_match(field, _DOUBLE), TYPES_BY_WIDTH.index("double"))
        .when(field != "", TYPES_BY_WIDTH.index("string"))
    )

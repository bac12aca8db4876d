"""Small general-purpose expression builders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    create_map,
    exists,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    transform,
    try_element_at,
    when,
)

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a predicate
    on 24 parsed fields would parse each row 24 times. It also infers constraints from them, which can
    double in number with each referenced column. A single-row generator blocks both optimizations.
    """
    return explode_outer(array(expr))


def isolate_evaluation(expr: Column) -> Column:
    """Like ``prevent_inlining``, for a large expression that spans dozens of fields.

    Whole-stage codegen would produce a method too large to JIT-compile, slowing down the entire
    stage. Spark excludes lambda bodies from that generated method.
    """
    return explode_outer(transform(array(lit(0)), lambda _: expr))


def split_codegen(expr: Column) -> Column:
    """Force a large projected expression to compile into small methods, outside whole-stage codegen.

    Spark does this for any projection containing a lambda, and interprets only the lambda, which is a
    no-op here. Downstream filters may still inline the expression unless ``prevent_inlining`` is used.
    """
    return when(exists(array(lit(True)), lambda x: x), expr)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, in processing order."""
    return monotonically_increasing_id() % (1 << _ROW_BITS)


def lookup_by_index(values: Iterable[str], index: Column) -> Column:
    """Look up a string literal by zero-based index; null if out of bounds."""
    return get(lit(list(values)).cast("array<string>"), index)


def lookup_by_key(
    mapping: Mapping[object, object], key: Column, map_type: str
) -> Column:
    """Look up a key in a literal map; null if the key is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col.cast(map_type), key)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum a numeric array with the given element type."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's maximum, using the first occurrence on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")

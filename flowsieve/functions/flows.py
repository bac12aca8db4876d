"""Column expressions for flow features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from flowsieve.schemas import FLOW, NUMERIC_FEATURES, REQUIRED_FEATURES


def any_missing(features: Iterable[str]) -> Column:
    """Check whether any of the given numeric features is null or NaN."""
    predicates = (
        (
            f"{name} IS NULL OR isnan({name})"
            if FLOW[name] == "double"
            else f"{name} IS NULL"
        )
        for name in features
    )
    return expr(" OR ".join(predicates))


def is_complete() -> Column:
    """Check whether a flow has every numeric feature, so it can be used for training without imputation."""
    return ~any_missing(NUMERIC_FEATURES)


def is_scorable() -> Column:
    """Check whether a flow has a protocol and every feature that is not imputed during cleaning."""
    return col("proto").isNotNull() & ~any_missing(REQUIRED_FEATURES)


def numeric_features() -> Column:
    """Return the numeric features as an array of doubles, in flow schema order."""
    return expr(f"array({', '.join(f'double({name})' for name in NUMERIC_FEATURES)})")


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, returning null if it is NaN or infinite."""
    as_double = value.cast("double")
    return when(F.abs(as_double) < float("inf"), as_double)


def sum_bytes(*columns: str) -> Column:
    """Sum byte counts as doubles to avoid integer overflow. Totals are exact up to 9 PB."""
    return F.sum(expr(" + ".join(f"double({name})" for name in columns)))

"""Deterministic train/test split."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from flowsieve.schemas import FLOW

TRAIN, TEST = "train", "test"

_BUCKETS = 1_000_000


def with_split(
    flows: DataFrame,
    by: Iterable[str] = FLOW,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split_name`` based on a seeded hash of the ``by`` columns.

    Unlike ``randomSplit``, this needs no sort and does not depend on file layout or task retries.
    With the default columns, duplicate flows are always assigned to the same split.
    """
    bucket = pmod(xxhash64(lit(seed), *by), lit(_BUCKETS))
    return flows.withColumn(
        "split_name", when(bucket < test_fraction * _BUCKETS, TEST).otherwise(TRAIN)
    )


def part(split_flows: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return split_flows.filter(col("split_name") == split_name)

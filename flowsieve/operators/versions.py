"""Row versioning to resolve the latest row per key, and change detection between DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, size, struct

VERSION = "row_version"
VERSION_TYPE = (
    "struct<turn:bigint,lead:bigint,rest:array<bigint>,revisions:array<bigint>>"
)
"""The table's write sequence number (``turn``), the row's sort key within that write, and its revisions.

The sort key's first element is a separate field so that Parquet can use it to skip old files.
"""


def row_version(write_seq: int, sort_key: Column) -> Column:
    """Build the version of a new row from a write sequence number and an integer-array sort key."""
    fields = struct(
        lit(write_seq), sort_key[0], F.slice(sort_key, 2, size(sort_key)), array()
    )
    return fields.cast(VERSION_TYPE).alias(VERSION)


def min_version() -> Column:
    """Return the lowest version, which any other row with the same key supersedes."""
    return row_version(0, lit([0]))


def drop_superseded(
    df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    loses_ties: bool = False,
) -> DataFrame:
    """Drop rows whose key has a higher version in ``other_df`` (or an equal one, if ``loses_ties``)."""
    versions_df = other_df.select(
        *(col(name).alias(f"_rival_{name}") for name in (*key_cols, VERSION))
    )
    is_stale = expr(f"_rival_{VERSION} {'>=' if loses_ties else '>'} {VERSION}")
    return df.join(
        versions_df,
        [*(col(name) == col(f"_rival_{name}") for name in key_cols), is_stale],
        "left_anti",
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of each row, using a type wide enough to sum into an order-independent checksum."""
    hash_inputs = (f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return expr(f"CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28))")


def find_changed_groups(
    old_df: DataFrame, new_df: DataFrame, group: Column
) -> DataFrame:
    """Return the ``group`` values whose rows differ between the inputs. Only checksums are shuffled."""
    hashed_df = old_df.withColumn("_digest", -row_hash(old_df)).union(
        new_df.withColumn("_digest", row_hash(new_df))
    )
    return (
        hashed_df.groupBy(group)
        .agg(F.sum("_digest").alias("_digest"))
        .filter("_digest != 0")
        .drop("_digest")
    )

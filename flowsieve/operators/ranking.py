"""Ranking and running totals for skewed groups.

A plain window sends a whole group to one task. Running totals are instead computed within slices
(contiguous ranges of the sort order), then offset by the total of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from flowsieve.functions.expressions import row_index_in_partition
from flowsieve.session import checkpoint

Order = Sequence[Column | str]

_BLOCK_BITS = 13


def block_id(column: str) -> Column:
    """Bucket a column of distinct integers into order-preserving blocks of at most 8,192 rows."""
    return shiftright(column, _BLOCK_BITS)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Order,
    group: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Group columns must not be null, and ``order`` must be unique within a group. ``slices`` must be
    non-decreasing in that order and not heavily skewed. If it is omitted, the rows are
    range-partitioned and checkpointed so that both passes use the same sampled boundaries.
    """
    if slices is None:
        partitioned_df = df.repartitionByRange(*group, *order)
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
    else:
        sliced_df = df.withColumn("_slice", slices)

    slice_keys = [*group, "_slice"]
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn(output_col, F.sum(value).over(slice_window))
        .join(_slice_offsets(sliced_df, value, group), slice_keys)
        .select(*df.columns, (col(output_col) + col("_carry")).alias(output_col))
    )


def _slice_offsets(
    sliced_df: DataFrame, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Return the total of all preceding slices for each group and slice."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.groupBy(*group, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *group,
            "_slice",
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_carry"),
        )
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Order,
    group: Sequence[str] = (),
    slices: Column | None = None,
    first: int = 1,
) -> DataFrame:
    """Add a row number within each group, starting at ``first``. See ``with_running_total`` for constraints."""
    numbered_df = with_running_total(df, output_col, lit(1), order, group, slices)
    return numbered_df.withColumn(output_col, col(output_col) + (first - 1))


def with_global_row_number(df: DataFrame, output_col: str, order: Order) -> DataFrame:
    """Add a global 1-based row number. Without groups, the rows are shuffled only once, for the sort."""
    position_cols = {"_slice": spark_partition_id(), "_row": row_index_in_partition()}
    sliced_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    # Small enough to broadcast: one row per partition.
    offsets_df = broadcast(_slice_offsets(sliced_df, lit(1)))
    return sliced_df.join(offsets_df, "_slice").select(
        *df.columns, expr("_carry + _row + 1").alias(output_col)
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``position`` column.

    Spark applies the limit within each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group shuffles only its top rows.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Rows are partially aggregated before the shuffle."""
    value_cols = [column for column in df.columns if column not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(*df.columns)

"""Join helpers that salt skewed keys and broadcast small inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowsieve.functions.expressions import array_sum, lookup_by_key
from flowsieve.operators.sketches import frequent_values
from flowsieve.session import SHUFFLE_PARTITIONS

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEY_SHARE = 0.001
MIN_HOT_KEY_ROWS = 10_000

_LANES_PER_TASK = 32


def _value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                (_value_bytes(value[field.name], field.dataType) for field in kind),
                lit(8),
            )
        case ArrayType():
            data_bytes = array_sum(
                transform(value, lambda item: _value_bytes(item, kind.elementType)),
                "bigint",
            )
        case _:
            data_bytes = lit(0)
    return coalesce(data_bytes, lit(0)).cast("bigint") + 8


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = sum(
        (_value_bytes(col(field.name), field.dataType) for field in df.schema), lit(8)
    )
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    return df.agg(_total_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def anti_join(df: DataFrame, history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop the rows whose key exists in ``history``, which may be very large."""
    return df.join(_candidate_keys(df, history, list(key)), list(key), "left_anti")


def semi_join(df: DataFrame, history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``history``, which may be very large."""
    return df.join(_candidate_keys(df, history, list(key)), list(key), "left_semi")


def _candidate_keys(df: DataFrame, history: DataFrame, key: list[str]) -> DataFrame:
    """Return the distinct keys in ``history`` that may match a key in ``df``.

    Filtering on the key range of ``df`` lets Parquet skip most of a history appended in key order. If
    the keys of ``df`` are small enough to broadcast, the remaining history is scanned but not shuffled.
    """
    join_keys = df.select(*key)
    size_bytes, min_key, max_key = join_keys.agg(
        _total_bytes(join_keys), F.min(key[0]), F.max(key[0])
    ).first()
    keys_in_range = history.filter(
        col(key[0]).between(lit(min_key), lit(max_key))
    ).select(*key)
    if size_bytes > MAX_BROADCAST_BYTES:
        return keys_in_range.distinct()
    return broadcast(
        keys_in_range.join(broadcast(join_keys), key, "left_semi").distinct()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough; otherwise fall back to ``join_skewed``."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return join_skewed(df, lookup, key, spread_by, how)


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting hot keys to spread them across tasks.

    A frequency sketch finds at most ``2 / HOT_KEY_SHARE`` hot keys. Each gets salt buckets in
    proportion to its row count. Rows are assigned to buckets by the hash of ``spread_by``, and the
    matching ``lookup`` row is replicated to every bucket.
    """
    key_hash = xxhash64(key)
    frequent_keys = frequent_values(
        df.select(key_hash.alias("digest")), "digest", HOT_KEY_SHARE
    )
    hot_keys = frequent_keys.filter(col("estimate") >= MIN_HOT_KEY_ROWS).collect()
    if not hot_keys:
        return df.join(lookup, key, how)

    total_salts = _LANES_PER_TASK * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salt_counts = {
        row.digest: math.ceil(total_salts * row.estimate / row.total)
        for row in hot_keys
    }
    n_salts = when(
        key_hash.isin(*salt_counts),
        lookup_by_key(salt_counts, key_hash, "map<bigint,int>"),
    ).otherwise(1)
    salted = df.withColumn("_lane", pmod(F.hash(spread_by), n_salts))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")

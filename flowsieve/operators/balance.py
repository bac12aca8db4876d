"""Repartition to use every core when computation costs far more than a shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def repartition_to_cores(df: DataFrame, unique_key: Iterable[str] = ()) -> DataFrame:
    """Repartition a scan to one partition per core, unless it already has more, as large scans do.

    A topic has few partitions, and a Parquet file may be a single row group. Without a key this uses
    round-robin partitioning, for which Spark first sorts the rows to keep task retries deterministic.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *unique_key)
    )

"""Parquet readers that take an explicit schema to avoid opening files for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.schemas import Schema, to_ddl

_BYTES_PER_CORE_AND_TRIGGER = 64 << 20


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, max_files: int | None = None
) -> DataFrame:
    """Stream files as they arrive, capping each trigger at ``max_files`` or, if unset, a per-core byte limit."""
    if max_files is None:
        rate_limit = {
            "maxBytesPerTrigger": _BYTES_PER_CORE_AND_TRIGGER
            * spark.sparkContext.defaultParallelism
        }
    else:
        rate_limit = {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(to_ddl(schema)).options(**rate_limit).parquet(path)

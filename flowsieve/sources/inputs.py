"""Readers for the Parquet tables in a data directory, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve import schemas
from flowsieve.sources.parquet import read_parquet, stream_parquet

TABLES = {
    "flow_messages": schemas.MESSAGE,
    "flow_csv_lines": schemas.CAPTURE_LINE,
    "labeled_flows": schemas.FLOW,
    "predicted_flows": schemas.PREDICTED_FLOW,
    "label_map": schemas.LABEL_MAP,
    "normal_logs": schemas.STORED_FLOW,
    "harmful_logs": schemas.STORED_FLOW,
    "alert_attempts": schemas.ALERT_ATTEMPT,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream without copying its files."""
    # The streaming file source only accepts a single file when it is matched by a glob pattern.
    return stream_parquet(
        spark, table_path(data_dir, f"{{{name}}}"), TABLES[name], max_files
    )


def read_stored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the normal and harmful flow tables."""
    normal_flows = read_table(spark, data_dir, "normal_logs")
    return normal_flows.unionByName(read_table(spark, data_dir, "harmful_logs"))

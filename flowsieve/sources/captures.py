"""Line-based reader for CSV capture files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    when,
)

from flowsieve.operators.joins import broadcast_if_small
from flowsieve.schemas import CAPTURE_LINE
from flowsieve.session import checkpoint

_MIN_SPLITS = "spark.sql.files.minPartitionNum"


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read captures from a file, directory or glob as ``file_name``, ``line_no`` and ``line_text``.

    Large files are still read in parallel: lines are numbered within each split, then offset by the
    line count of the preceding splits. Only the per-split counts are shuffled.
    """
    if spark.conf.get(_MIN_SPLITS, None) is None:
        # Pin this setting: its default depends on the executor count, which may change between the two passes.
        spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    try:
        raw_lines = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"There are no capture files at {path}") from error
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    keys = ["file_name", "split_start"]
    splits = lines.groupBy(*keys).agg(
        F.min("read_order").alias("first"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits = checkpoint(
        splits.withColumn("lines_before", cumulative_lines - col("lines"))
    )

    split_line_no = col("read_order") - col("first") + 1
    line_no = when(
        split_line_no.between(1, col("lines")), col("lines_before") + split_line_no
    ).otherwise(
        raise_error(
            "The captures, or the settings that split them, changed while they were read."
        )
    )
    return (
        lines.join(broadcast_if_small(splits), keys, "left")
        .withColumn("line_no", line_no)
        .select(*CAPTURE_LINE)
    )

"""Input helpers shared by several queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flowsieve.deployment import Deployment
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.labeling import label_arrivals
from flowsieve.operators.messages import decode
from flowsieve.schemas import LINE_ID, MESSAGE_FIELDS, MESSAGE_ID
from flowsieve.sources.inputs import read_table, table_path
from flowsieve.sources.stores import HarmfulStore, NormalStore


def read_repartitioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the capture lines, repartitioned to use all cores."""
    return repartition_to_cores(read_table(spark, data_dir, "flow_csv_lines"), LINE_ID)


def read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages, repartitioned to use all cores."""
    return repartition_to_cores(
        read_table(spark, data_dir, "flow_messages"), MESSAGE_ID
    )


def read_decoded_messages(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Read all messages and decode the given fields."""
    return decode(read_repartitioned_messages(spark, data_dir), fields)


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted flows with their verdicts, deduplicated to one row per arrival."""
    predictions = read_table(spark, data_dir, "predicted_flows")
    return label_arrivals(predictions, read_table(spark, data_dir, "label_map"))


def open_read_only_stores(
    spark: SparkSession, data_dir: str
) -> tuple[NormalStore, HarmfulStore]:
    """Open the ``normal_logs`` and ``harmful_logs`` input tables as read-only stores."""
    normal_store = NormalStore(spark, table_path(data_dir, "normal_logs"))
    return normal_store, HarmfulStore(spark, table_path(data_dir, "harmful_logs"))


def create_deployment_with_stores(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a scratch deployment with both stores seeded from the input tables, which are never modified."""
    deployment = Deployment.scratch(spark)
    for target, source in zip(
        (deployment.normal, deployment.harmful),
        open_read_only_stores(spark, data_dir),
        strict=True,
    ):
        if source.exists():
            target.adopt(source.folder.path)
    return deployment

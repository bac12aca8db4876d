"""The topic, model registry and tables that make up a deployment."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from flowsieve import schemas
from flowsieve.model.registry import ModelRegistry
from flowsieve.session import new_workspace_path
from flowsieve.sources.bookmarks import Bookmark
from flowsieve.sources.files import Folder
from flowsieve.sources.reporting import ParquetRollupTable, RollupTable
from flowsieve.sources.stores import (
    CaptureTable,
    HarmfulStore,
    NormalStore,
    Outbox,
    RejectedFlows,
    SearchIndex,
)
from flowsieve.sources.tables import BatchTable, StreamableTable, KeyedTable
from flowsieve.sources.topics import FolderTopic, Topic
from flowsieve.streaming.aggregates import AttackBursts, HarmfulShare
from flowsieve.streaming.alerts import OverdueAlerts


@dataclass(frozen=True)
class Deployment:
    """The sources and sinks used by jobs. Each is created in storage on first write."""

    spark: SparkSession
    root: str
    topic: Topic
    models: ModelRegistry
    captures: CaptureTable
    verdicts: StreamableTable
    """Every verdict from the classifier stream, with its message and model version."""
    normal: NormalStore
    harmful: HarmfulStore
    documents: KeyedTable | SearchIndex
    """Harmful flows as search documents for the threat dashboard."""
    quarantine: BatchTable
    """Messages that could not be classified."""
    rejected_flows: RejectedFlows
    scores: BatchTable
    outbox: Outbox
    rollup: RollupTable
    rejected_groups: BatchTable
    """Hourly aggregates that cannot be stored in the rollup table."""
    harmful_share: HarmfulShare
    attack_bursts: AttackBursts
    overdue_alerts: OverdueAlerts

    @classmethod
    def at(cls, spark: SparkSession, root: str, **overrides: Any) -> Deployment:
        """Build a deployment with all components under ``root``, except those given in ``overrides``."""
        root = str(root).rstrip("/")

        def make_table(name: str, schema: schemas.Schema) -> BatchTable:
            return BatchTable(spark, f"{root}/{name}", schema)

        defaults = {
            "topic": FolderTopic(spark, f"{root}/topic"),
            "models": ModelRegistry(spark, f"{root}/models"),
            "captures": CaptureTable(spark, f"{root}/captures"),
            "verdicts": StreamableTable(spark, f"{root}/verdicts", schemas.VERDICT),
            "normal": NormalStore(spark, f"{root}/normal"),
            "harmful": HarmfulStore(spark, f"{root}/harmful"),
            "documents": KeyedTable(
                spark, f"{root}/documents", schemas.DOCUMENT, ["log_id"]
            ),
            "quarantine": make_table("quarantine", schemas.QUARANTINED_MESSAGE),
            "rejected_flows": RejectedFlows(spark, f"{root}/rejected_flows"),
            "scores": make_table("scores", schemas.MESSAGE_SCORE),
            "outbox": Outbox(spark, f"{root}/outbox"),
            "rollup": ParquetRollupTable(spark, f"{root}/rollup"),
            "rejected_groups": make_table("rejected_groups", schemas.ROLLUP),
            "harmful_share": HarmfulShare(spark, f"{root}/harmful_share"),
            "attack_bursts": AttackBursts(spark, f"{root}/attack_bursts"),
            "overdue_alerts": OverdueAlerts(spark, f"{root}/overdue_alerts"),
        }
        return cls(spark, root, **(defaults | overrides))

    @classmethod
    def scratch(cls, spark: SparkSession, **overrides: Any) -> Deployment:
        """Build an empty deployment in the cluster's shared workspace."""
        return cls.at(spark, new_workspace_path(spark), **overrides)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def status(self, job_name: str) -> Folder:
        """Return a long-running job's status directory; the latest version holds its current progress."""
        return Folder(self.spark, self.path(f"status/{job_name}"))

    def bookmark(self, job_name: str) -> Bookmark:
        """Return the bookmark that tracks an incremental batch job's progress."""
        return Bookmark(self.spark, self.path(f"bookmarks/{job_name}"))

    def bookmarks(self) -> list[Bookmark]:
        return [
            self.bookmark(job_name)
            for job_name in Folder(self.spark, self.path("bookmarks")).names()
        ]

    def tables(self) -> list[BatchTable]:
        """Return the components stored as Parquet tables."""
        monitoring_tables = (
            self.harmful_share.table,
            self.attack_bursts.table,
            self.overdue_alerts.table,
        )
        return [
            component
            for component in (*vars(self).values(), *monitoring_tables)
            if isinstance(component, BatchTable)
        ]

    def create_views(self, names: Container[str]) -> None:
        """Register a temp view over the current snapshot of each readable component in ``names``."""
        for name, component in vars(self).items():
            if name in names and hasattr(component, "read"):
                component.read().createOrReplaceTempView(name)

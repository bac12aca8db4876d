"""Progress tracking for incremental batch jobs."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession

from flowsieve.sources.files import Folder
from flowsieve.sources.tables import Snapshot


class Bookmark:
    """Tracks the last processed snapshot of each table so a job's next run reads only new data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def read(self) -> dict[str, Snapshot]:
        """Return the last saved snapshots by table name, defaulting to empty snapshots before the first run."""
        _, saved = self.folder.latest_version()
        return defaultdict(
            Snapshot,
            {name: Snapshot(*fields) for name, fields in (saved or {}).items()},
        )

    def save(self, snapshots: dict[str, Snapshot]) -> None:
        self.folder.publish_next_version(snapshots)

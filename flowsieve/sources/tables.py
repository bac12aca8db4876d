"""Parquet tables with atomic writes and idempotent batch appends.

Spark's append mode duplicates rows when a job is retried, and its overwrite mode deletes before it writes.
Here every write goes to a new directory and is committed by a small metadata file that references it::

    data/write=<id>/     the immutable Parquet files of one write
    names/<batch>        maps a batch name to its write, which makes a repeated append a no-op
    open/<id>            marks an append as visible to readers; moved to merged/ once it is rewritten
    versions/<number>    manifest of the writes that remain after a rewrite

Only ``open`` is ever listed. Readers never see a partial write, and a DataFrame stays pinned to the
snapshot it was read from. Nothing is deleted here; ``obsolete_paths`` lists the paths that can be expired.
"""

from __future__ import annotations

import functools
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, lit

from flowsieve.operators.joins import broadcast_if_small, anti_join
from flowsieve.operators.ranking import latest_per_key
from flowsieve.operators.versions import (
    VERSION,
    VERSION_TYPE,
    row_hash,
    find_changed_groups,
    min_version,
    row_version,
    drop_superseded,
)
from flowsieve.schemas import Schema, conform_to_schema, to_ddl
from flowsieve.session import cached
from flowsieve.sources.files import Folder
from flowsieve.sources.parquet import read_parquet, stream_parquet

_DEFINITION_FILE = "_table.json"
_WRITE_DIR_PREFIX = "data/write="

Transform = Callable[[DataFrame], DataFrame]


class Snapshot(NamedTuple):
    """The writes that make up a table at a point in time."""

    version: int = 0
    base: Sequence[str] = ()
    """The latest full rewrite of the table, if any."""
    folded: Sequence[str] = ()
    """Incremental compactions of the batches appended after the base."""
    batches: Sequence[str] = ()

    @property
    def additions(self) -> list[str]:
        return [*self.folded, *self.batches]

    @property
    def writes(self) -> set[str]:
        return {*self.base, *self.additions}


class BatchTable:
    """A table that supports named batch appends and atomic rewrites.

    A location that holds plain Parquet is read-only; ``adopt`` it into a new table to write to it.
    """

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bookkeeping: Schema = {}
    """Metadata columns that are stored when present in a write, but excluded from ``read``."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._columns = {**schema, **self.bookkeeping}
        # Writes are immutable, so the most recent file listing can be reused.
        self._open_again = functools.lru_cache(maxsize=1)(self._open)

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self) -> None:
        """Create the table if it does not exist. Fail if the path holds other data or a different definition."""
        definition = {"columns": to_ddl(self.schema), "key": list(self.key)}
        if self._is_plain_parquet():
            raise ValueError(
                f"{self.folder.path} holds other data. Adopt it into a new table."
            )
        if self.folder.remember(_DEFINITION_FILE, lambda: definition) != definition:
            raise ValueError(
                f"{self.folder.path} is defined with other columns or another key."
            )

    def adopt(self, location: str) -> None:
        """Register an external Parquet dataset as the table's initial content, without copying it."""
        self.create()
        self._publish(Snapshot(), base=[Folder(self.spark, location).uri()])

    def snapshot(self) -> Snapshot:
        if self._is_plain_parquet():
            return Snapshot(base=[self.folder.uri()])
        # List appends before reading the manifest, so those being merged by a concurrent rewrite are not missed.
        appended = [_WRITE_DIR_PREFIX + name for name in self.folder.names("open")]
        version, manifest = self.folder.latest_version()
        base, compacted, merged_appends = manifest or ([], [], [])
        return Snapshot(
            version, base, compacted, sorted(set(appended).difference(merged_appends))
        )

    def scan(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the given or current snapshot, including metadata columns."""
        return self.load((snapshot or self.snapshot()).writes)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.scan(snapshot).select(*self.schema)

    def has_batch(self, batch: str) -> bool:
        return bool(self._writes_of(batch))

    def read_batch(self, batch: str) -> DataFrame:
        """Read a named batch, or return an empty DataFrame if it does not exist."""
        return self.load(self._writes_of(batch)).select(*self.schema)

    def load(self, writes: Collection[str]) -> DataFrame:
        """Read the given writes of a snapshot as stored, without merging rows."""
        if not writes:
            null_columns = (
                f"CAST(NULL AS {dtype}) `{name}`"
                for name, dtype in self._columns.items()
            )
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        external_paths = (
            write for write in writes if not write.startswith(_WRITE_DIR_PREFIX)
        )
        dfs = [
            read_parquet(self.spark, location, self._columns)
            for location in external_paths
        ]
        if paths := tuple(
            sorted(
                self.folder / write
                for write in writes
                if write.startswith(_WRITE_DIR_PREFIX)
            )
        ):
            dfs.append(self._open_again(paths))
        return functools.reduce(
            lambda a, b: a.union(b), (df.selectExpr(*self._columns) for df in dfs)
        )

    def changed(self, before: Snapshot, after: Snapshot, group: Column) -> DataFrame:
        """Return the ``group`` values whose rows differ between two snapshots. Compaction alone is not a change."""
        removed_df = self.load(before.writes - after.writes)
        added_df = self.load(after.writes - before.writes)
        return find_changed_groups(
            removed_df.select(*self.schema), added_df.select(*self.schema), group
        )

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append rows unless a batch with this name is already committed. Return the number of rows added."""
        if batch is not None and self.has_batch(batch):
            return 0
        write = f"{_WRITE_DIR_PREFIX}append-{uuid.uuid4().hex}"
        if count := self._write(df, self._draft(write)):
            self._show(
                write
                if batch is None
                else self.folder.remember(f"names/{batch}", lambda: write)
            )
        return count

    def append_new(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append the rows whose key is not yet in the table. Skip the write if there are none."""
        with cached(df):
            new_df = self.lacking(df, key)
            return 0 if new_df.isEmpty() else self.append(new_df)

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table (an anti join)."""
        writes = self.snapshot().writes
        return anti_join(df, self.load(writes), key) if writes else df

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._rewrite(self.snapshot(), df)

    def rewrite(self, transform: Transform = lambda df: df) -> int:
        """Rewrite the whole table, applying ``transform``. Concurrently appended batches are preserved."""
        snapshot = self.snapshot()
        return self._rewrite(snapshot, transform(self.scan(snapshot)))

    def fold(self, transform: Transform = lambda df: df) -> int:
        """Compact only the batches appended since the last rewrite, so the cost does not grow with history."""
        snapshot = self.snapshot()
        write = f"{_WRITE_DIR_PREFIX}fold-{uuid.uuid4().hex}"
        if not snapshot.batches:
            return 0
        count = self._write(
            transform(self.scan(Snapshot(batches=snapshot.batches))), write
        )
        self._publish(snapshot, snapshot.base, [*snapshot.folded, write])
        return count

    def obsolete_paths(self, still_read: Collection[str] = ()) -> list[str]:
        """List the write paths that the current snapshot does not reference, excluding those in ``still_read``.

        Expire a path only once it is older than any running job and any batch awaiting replay.
        """
        unused = (
            {f"data/{name}" for name in self.folder.names("data")}
            - self.snapshot().writes
            - set(still_read)
        )
        return [self.folder / write for write in sorted(unused)]

    def _is_plain_parquet(self) -> bool:
        return not self.folder.exists(_DEFINITION_FILE) and bool(self.folder.names())

    def _writes_of(self, batch: str) -> list[str]:
        """Return a batch's writes, making them visible if its job failed right after committing.

        A batch is committed once its name is recorded.
        """
        if not self.folder.exists(f"names/{batch}"):
            return []
        self._show(write := self.folder.read_json(f"names/{batch}"))
        return [write]

    def _draft(self, write: str) -> str:
        """Return the staging location that holds an append's files until it is committed."""
        return write

    def _show(self, write: str) -> None:
        marker = write.removeprefix(_WRITE_DIR_PREFIX)
        if not self.folder.exists(f"open/{marker}") and not self.folder.exists(
            f"merged/{marker}"
        ):
            self.folder.write_text(f"open/{marker}", "")

    def _rewrite(self, snapshot: Snapshot, df: DataFrame) -> int:
        write = f"{_WRITE_DIR_PREFIX}rewrite-{uuid.uuid4().hex}"
        count = self._write(df, write)
        self._publish(snapshot, base=[write])
        return count

    def _publish(
        self, snapshot: Snapshot, base: Sequence[str], compacted: Sequence[str] = ()
    ) -> None:
        # The latest manifest hides the appends it merged, so move their markers out of open/ before superseding it.
        *_, merged_appends = self.folder.latest_version()[1] or [[]]
        for marker in set(self.folder.names("open")).intersection(
            write.removeprefix(_WRITE_DIR_PREFIX) for write in merged_appends
        ):
            self.folder.move(f"open/{marker}", f"merged/{marker}")
        self.folder.publish_version(
            snapshot.version + 1, [base, compacted, snapshot.batches]
        )

    def _open(self, paths: tuple[str, ...]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self._columns))
            .option("basePath", self.folder / "data")
            .parquet(*paths)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Distribute rows across output files. Subclasses override this to control the file layout."""
        return df

    def _write(self, df: DataFrame, location: str) -> int:
        self.create()
        input_columns = set(df.columns)
        observation = Observation()
        metadata_schema = {
            name: dtype
            for name, dtype in self.bookkeeping.items()
            if name in input_columns
        }
        observed_df = self._arrange(
            conform_to_schema(df, {**self.schema, **metadata_schema})
        ).observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            self.folder / location, partitionBy=list(self.partition_by)
        )
        return observation.get["rows"]


class StreamableTable(BatchTable):
    """An unpartitioned table usable as a streaming source. Appends are staged, then moved into place on commit."""

    def stream(self) -> DataFrame:
        """Stream each appended row exactly once, even if its batch failed and was replayed. Rewrites are ignored."""
        self.create()
        return stream_parquet(
            self.spark, self.folder / f"{_WRITE_DIR_PREFIX}append-*", self.schema
        )

    def _draft(self, write: str) -> str:
        return write.replace("append-", "draft-")

    def _show(self, write: str) -> None:
        if self.folder.exists(self._draft(write)):
            self.folder.move(self._draft(write), write)
        super()._show(write)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key. Upserts only append; ``rewrite`` materializes the merge."""

    bookkeeping = {VERSION: VERSION_TYPE}

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        order: Column | None = None,
        batch: str | None = None,
        writer: str | None = None,
    ) -> int:
        """Insert or replace whole rows by key, and return the number of keys written.

        For duplicate keys, the row with the greatest ``order`` (an integer array) wins. Consecutive upserts
        from the same named ``writer``, such as a stream, share an epoch, so they may arrive in any order.
        """
        epoch_log = Folder(self.spark, self.folder / "_turns")
        epoch, last_writer = epoch_log.latest_version()
        if (writer is None or writer != last_writer) and not (
            batch and self.has_batch(batch)
        ):
            epoch += 1
            # Writers that start concurrently share an epoch.
            with suppress(FileExistsError):
                epoch_log.publish_version(epoch, writer)
        versioned_df = df.select(
            *self.schema, row_version(epoch, lit([0]) if order is None else order)
        )
        return self.append(
            (
                versioned_df
                if order is None
                else latest_per_key(versioned_df, self.key, VERSION)
            ),
            batch,
        )

    def revise(self, df: DataFrame) -> int:
        """Write back updated rows that were read with ``scan``.

        A revision supersedes its source row, but not a newer row that has since replaced it.
        """
        revisions = array_append(f"{VERSION}.revisions", time.time_ns())
        return self.append(
            df.withColumn(VERSION, col(VERSION).withField("revisions", revisions))
        )

    def scan(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the latest row per key. Merging uses only keys and versions, so filters push down to base files."""
        snapshot = snapshot or self.snapshot()
        if not snapshot.additions:
            return self.load(snapshot.base)
        changes_df = self.load(snapshot.additions)
        if len(snapshot.additions) > 1:
            changes_df = latest_per_key(changes_df, self.key, VERSION)
        if not snapshot.base:
            return changes_df
        base_df = self.load(snapshot.base)
        matched_df = base_df.join(changes_df.select(*self.key), self.key, "left_semi")
        return drop_superseded(changes_df, matched_df, self.key).union(
            drop_superseded(base_df, changes_df, self.key, loses_ties=True)
        )

    def load(self, writes: Collection[str]) -> DataFrame:
        return (
            super().load(writes).withColumn(VERSION, coalesce(VERSION, min_version()))
        )

    def changed(self, before: Snapshot, after: Snapshot, group: Column) -> DataFrame:
        def hash_latest_rows(df: DataFrame) -> DataFrame:
            hashed_df = df.select(
                *self.key, VERSION, group.alias("group"), row_hash(df).alias("digest")
            )
            return latest_per_key(
                hashed_df.join(affected_keys, self.key, "left_semi"), self.key, VERSION
            )

        affected_keys = broadcast_if_small(
            self.load(before.writes ^ after.writes).select(*self.key)
        )
        return find_changed_groups(
            hash_latest_rows(self.load(before.writes)),
            hash_latest_rows(self.load(after.writes)),
            col("group"),
        )

    def current(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Filter rows from ``load`` to those current in a snapshot. Files older than all input rows are skipped."""
        (oldest,) = df.agg(F.min(VERSION)).first()
        if oldest is None:
            return df.limit(0)
        epoch = col(f"{VERSION}.turn")
        lead = col(f"{VERSION}.lead")
        candidates_df = (
            super()
            .load(snapshot.writes)
            .filter(
                (epoch > oldest.turn) | (epoch == oldest.turn) & (lead >= oldest.lead)
            )
        )
        return drop_superseded(df, candidates_df, self.key).dropDuplicates(self.key)

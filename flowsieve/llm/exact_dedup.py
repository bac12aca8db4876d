"""Exact deduplication of an append-only Parquet table of documents, using stateful streaming.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
State is stored on disk in RocksDB and never expires. For each digest it holds the id and locator (file
and row) of the first document seen, but not its text. When a digest repeats, both texts are read and
compared byte by byte, so even a hash collision cannot merge different texts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    left,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.expressions import prevent_inlining
from flowsieve.llm.columns import whole_text
from flowsieve.operators.joins import broadcast_if_small, join_lookup, join_skewed
from flowsieve.schemas import to_ddl
from flowsieve.session import materialize_as_parquet, new_workspace_path
from flowsieve.sources.parquet import read_parquet
from flowsieve.sources.tables import BatchTable
from flowsieve.streaming.runner import StreamConfig

_SOURCE_SCHEMA = {"doc_id": "bigint", "text": "string"}
_LOCATOR_TYPE = "struct<file:string,row:bigint>"
_RESULT_SCHEMA = {
    "doc_id": "bigint",
    "locator": _LOCATOR_TYPE,
    "text_sha256": "string",
    "first_id": "bigint",
    "first_locator": _LOCATOR_TYPE,
    "colliding_text": "string",
}


def normalise_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(
        whole_text(text), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def _row_locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _dedup_order() -> list[Column]:
    """Return the sort keys that decide which duplicate to keep: lowest id first, nulls last, then locator."""
    return [col("doc_id").isNull().alias("lacks_id"), col("doc_id"), col("locator")]


def _collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect distinct file names to the driver. Spark already lists at least as many for any source scan."""
    return [name for (name,) in files_df.distinct().collect()]


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet files at ``source`` (``doc_id``, ``text``), which must be append-only.

    State and results are stored under ``workspace``, so later runs process only new files.
    ``digest_bytes`` truncates the state keys, which costs more comparisons but does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        workspace: str | None = None,
        digest_bytes: int = 32,
    ) -> None:
        workspace = workspace or new_workspace_path(spark)
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.digest_bytes = digest_bytes
        self.checkpoint = f"{workspace}/checkpoint"
        self.verdicts = BatchTable(spark, f"{workspace}/verdicts", _RESULT_SCHEMA)
        """Maps each document to the first one with the same digest, and stores its text on a hash collision."""

    def start(self, trigger_seconds: float | None = None) -> StreamingQuery:
        """Start the stream. Without a trigger interval, it stops after processing the available files.

        Each micro-batch takes all new files, with no limit. It reads each earlier file at most once to
        fetch the originals of repeated digests, so splitting a backlog into small batches would only cost more.
        """
        parent, name = posixpath.split(self.source)
        # The file source only accepts a single file when it is selected by a glob pattern.
        source_df = self.spark.readStream.schema(to_ddl(_SOURCE_SCHEMA)).parquet(
            posixpath.join(parent, f"{{{name}}}")
        )
        # Later micro-batches have later timestamps, so the first document for a digest is never replaced.
        sort_key = struct(
            current_timestamp().alias("seen_at"), *_dedup_order(), "text_sha256"
        )
        # Partial aggregation before the shuffle reduces a hot digest to one row per task. The per-file
        # grouping set tells each micro-batch which files it has read.
        state_df = (
            self._digested(source_df)
            .select(
                "digest", col("locator.file").alias("file"), sort_key.alias("claim")
            )
            .groupingSets([["digest"], ["file"]], "digest", "file")
            .agg(F.min("claim").alias("first"), count("*").alias("sightings"))
        )
        return StreamConfig(self.checkpoint, trigger_seconds).for_each_batch(
            state_df, self._judge, "update"
        )

    def catch_up(self) -> ExactDeduplicator:
        """Process the documents that have arrived since the last run."""
        self.start().awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``locator`` per processed row.

        Each duplicate group keeps exactly one row, regardless of arrival order: the lowest ``doc_id``,
        with nulls last and ties broken by locator. Null text is treated as empty. Texts are compared
        in full. Other columns are ignored; empty input gives empty output.
        """
        group_key = struct("first_locator", "colliding_text")
        results_df = self.verdicts.read().withColumn("group", group_key)
        duplicate_groups_df = materialize_as_parquet(
            results_df.groupBy("group")
            .agg(
                F.min(struct(*_dedup_order())).alias("keeper"), count("*").alias("size")
            )
            .filter(col("size") > 1)
        )
        is_unique = col("size").isNull()
        return join_skewed(
            results_df, duplicate_groups_df, "group", col("locator"), "left"
        ).select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("keeper.locator") == col("locator"))).alias("kept"),
            "text_sha256",
            "locator",
        )

    def _digested(self, source_df: DataFrame) -> DataFrame:
        texts_df = source_df.select(
            "doc_id",
            _row_locator().alias("locator"),
            prevent_inlining(normalise_whitespace()).alias("text"),
        )
        hashed_df = texts_df.withColumn(
            "text_sha256", prevent_inlining(sha2("text", 256))
        )
        return hashed_df.withColumn(
            "digest", unhex(left("text_sha256", lit(2 * self.digest_bytes)))
        )

    def _read(self, files: Collection[str]) -> DataFrame:
        return read_parquet(self.spark, self.source, _SOURCE_SCHEMA).filter(
            col("_metadata.file_path").isin(*files)
        )

    def _judge(self, updates_df: DataFrame, batch_id: str) -> None:
        """Append a deduplication result for each document in a micro-batch, given the batch's state updates."""
        first_seen_cols = (
            col("first.doc_id").alias("first_id"),
            col("first.locator").alias("first_locator"),
        )
        digests_df = updates_df.filter(col("digest").isNotNull())
        unique_df = digests_df.filter("sightings = 1").select(
            "first.doc_id", "first.locator", "first.text_sha256", *first_seen_cols
        )
        matches_df = digests_df.filter("sightings > 1").select(
            "digest", *first_seen_cols
        )

        new_files = _collect_file_names(
            updates_df.filter(col("digest").isNull()).select("file")
        )
        candidates_df = materialize_as_parquet(
            join_lookup(
                self._digested(self._read(new_files)),
                matches_df,
                "digest",
                col("locator"),
            )
        )
        originals_df = candidates_df.filter("locator = first_locator").select(
            "digest", "text"
        )
        earlier_matches_df = matches_df.filter(
            ~col("first_locator.file").isin(*new_files)
        )
        if earlier_files := _collect_file_names(
            earlier_matches_df.select("first_locator.file")
        ):
            earlier_docs_df = self._read(earlier_files).select(
                _row_locator().alias("first_locator"), "text"
            )
            earlier_originals_df = earlier_docs_df.join(
                broadcast_if_small(earlier_matches_df), "first_locator"
            )
            originals_df = originals_df.union(
                earlier_originals_df.select("digest", normalise_whitespace())
            )

        compared_df = join_skewed(
            candidates_df,
            originals_df.toDF("digest", "first_text"),
            "digest",
            col("locator"),
        )
        compared_df = compared_df.withColumn(
            "colliding_text", when(col("text") != col("first_text"), col("text"))
        )
        self.verdicts.append(
            compared_df.select(*_RESULT_SCHEMA).unionByName(
                unique_df, allowMissingColumns=True
            ),
            batch_id,
        )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``ExactDeduplicator.groups`` marks as kept, with all their columns.

    Locators refer to files, so the input is first staged in the cluster's shared directory.
    """
    spark = docs_df.sparkSession
    path = new_workspace_path(docs_df.sparkSession)
    column_mapping = {
        name: name if name in _SOURCE_SCHEMA else f"other_{i}"
        for i, name in enumerate(docs_df.columns)
    }
    staged_df = docs_df.toDF(*column_mapping.values()).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    staged_df.write.parquet(path, compression="zstd")
    duplicates_df = materialize_as_parquet(
        ExactDeduplicator(spark, path)
        .catch_up()
        .groups()
        .filter(~col("kept"))
        .select("locator")
    )
    with_locator_df = (
        spark.read.schema(staged_df.schema)
        .parquet(path)
        .withColumn("locator", _row_locator())
    )
    return (
        with_locator_df.join(broadcast_if_small(duplicates_df), "locator", "left_anti")
        .select(*column_mapping.values())
        .toDF(*column_mapping)
    )

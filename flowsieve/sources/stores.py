"""Storage for classified flows and ingested captures."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, replace, when, xxhash64

from flowsieve.functions.times import format_millis
from flowsieve.operators.joins import anti_join
from flowsieve.operators.ranking import latest_per_key
from flowsieve.operators.versions import VERSION, VERSION_TYPE
from flowsieve.schemas import (
    ALERT,
    ARRIVAL,
    CAPTURE_LINE,
    DOCUMENT,
    FLOW,
    LINE_ID,
    OK,
    STORED_FLOW,
    conform_to_schema,
    columns_of_type,
)
from flowsieve.sources.bookmarks import Bookmark
from flowsieve.sources.tables import BatchTable, KeyedTable, Snapshot

COMMON_PROTOCOLS = ("tcp", "udp")

# Spark SQL type to Elasticsearch field type. Strings map to keyword for exact matching.
_INDEX_TYPES = {
    "string": "keyword",
    "int": "integer",
    "bigint": "long",
    "double": "double",
    "boolean": "boolean",
    "timestamp_ntz": "date",
}


def proto_key(proto: Column) -> Column:
    """Return the partition value for a protocol: its name if path-safe, otherwise a hash.

    Partition values cannot distinguish empty strings from null, may be inferred as numbers and are
    limited in length. The data files therefore keep the original value, and this key is only for pruning.
    """
    hashed_proto = concat(lit("~"), lower(F.hex(xxhash64(proto))))
    return when(proto.rlike(r"\A[a-z][a-z0-9_.-]{0,63}\z"), proto).otherwise(
        hashed_proto
    )


def _ingestion_date() -> Column:
    return col("ingestion_time").cast("date")


class NormalStore(BatchTable):
    """Append-only Parquet table of normal flows, partitioned by protocol and, for common protocols, by day."""

    partition_by = ("proto_key", "day")
    bookkeeping = ARRIVAL | {"proto_key": "string", "day": "date"}

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORED_FLOW)
        self.compacted_arrivals = BatchTable(
            spark, self.folder / "compacted_arrivals", ARRIVAL
        )
        """Arrival numbers of compacted rows, stored separately because compaction removes duplicates."""

    def unseen(self, arrivals: DataFrame) -> DataFrame:
        """Return the rows whose arrival number has never been appended."""
        if batches := self.snapshot().batches:
            arrivals = anti_join(arrivals, self.load(batches), ARRIVAL)
        return self.compacted_arrivals.lacking(arrivals, ARRIVAL)

    def read_days(
        self, days: Collection[date], snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the flows ingested on the given days, pruning day partitions for the common protocols."""
        partition_filter = col("day").isNull() | col("day").isin(*days)
        return (
            self.scan(snapshot)
            .filter(partition_filter & _ingestion_date().isin(*days))
            .select(*self.schema)
        )

    def read_protocol(self, proto: str | None) -> DataFrame:
        """Read the flows for one protocol, using partition pruning."""
        proto_literal = lit(proto).cast("string")
        partition_filter = col("proto_key").isNull() | (
            col("proto_key") == proto_key(proto_literal)
        )
        return (
            self.scan()
            .filter(partition_filter & col("proto").eqNullSafe(proto_literal))
            .select(*self.schema)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows so one task writes each partition, unless AQE splits it due to skew.

        Rare protocols are not partitioned by day, to avoid creating many small files.
        """
        day = when(col("proto").isin(*COMMON_PROTOCOLS), _ingestion_date())
        return (
            df.withColumns({"proto_key": proto_key(col("proto")), "day": day})
            .hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, "ingestion_time")
        )

    def _publish(
        self, previous: Snapshot, base: Sequence[str], compacted: Sequence[str] = ()
    ) -> None:
        if previous.batches:
            self.compacted_arrivals.append(
                self.load(previous.batches).select(*ARRIVAL).dropna().hint("rebalance")
            )
        super()._publish(previous, base, compacted)

    def _open(self, paths: tuple[str, ...]) -> DataFrame:
        """Scan common protocols separately to avoid skew.

        When mixed with many small files, their large files get packed into the same input partitions.
        """
        flows = super()._open(paths)
        is_common = col("proto_key").isin(*COMMON_PROTOCOLS)
        return flows.filter(is_common).union(flows.filter(~is_common))


class HarmfulStore(KeyedTable):
    """Flows classified as harmful, with one document per log id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORED_FLOW, key=["log_id"])


class Outbox(BatchTable):
    """Alert messages queued for a mailer, plus a backlog of pending documents for each severity."""

    bookkeeping = {VERSION: VERSION_TYPE}

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ALERT)

    def backlog(self, severity: str) -> BatchTable:
        schema = STORED_FLOW | self.bookkeeping | {"has_message": "boolean"}
        return BatchTable(
            self.spark, self.folder / f"_backlogs/{severity}/documents", schema
        )

    def bookmark(self, severity: str) -> Bookmark:
        """Return the bookmark tracking which store and outbox writes have been applied to a backlog."""
        return Bookmark(self.spark, self.folder / f"_backlogs/{severity}/bookmark")

    def obsolete_paths(self, still_read: Collection[str] = ()) -> list[str]:
        backlogs = map(self.backlog, self.folder.names("_backlogs"))
        return super().obsolete_paths(still_read) + [
            path for table in backlogs for path in table.obsolete_paths()
        ]


class RejectedFlows(BatchTable):
    """Dead-letter table for harmful flows that cannot be written to a keyed store, with the reason in ``status``."""

    bookkeeping = ARRIVAL

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORED_FLOW | {"status": "string"})


class CaptureTable(BatchTable):
    """Ingested capture lines, partitioned by status.

    Parsed flows and quarantined lines are written in a single pass and committed atomically.
    """

    partition_by = ("status",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CAPTURE_LINE | {"status": "string"} | FLOW)

    def flows(self) -> DataFrame:
        return self.read().filter(col("status") == OK).select(*LINE_ID, *FLOW)

    def quarantine(self) -> DataFrame:
        return self.read().filter(col("status") != OK).select(*CAPTURE_LINE, "status")


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index of harmful documents. Requires the ``elasticsearch-spark`` package."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    source: str = "es"

    @staticmethod
    def mapping() -> dict[str, dict]:
        """Return the create-index request body, with explicit field types to avoid dynamic mapping."""
        return {
            "mappings": {
                "properties": {
                    name: {"type": _INDEX_TYPES[dtype]}
                    for name, dtype in DOCUMENT.items()
                }
            }
        }

    def read(self) -> DataFrame:
        """Read the documents as stored flows, loading dates as their original indexed strings."""
        options = {"es.mapping.date.rich": "false", **self.options}
        return conform_to_schema(
            self.spark.read.load(self.name, self.source, **options), STORED_FLOW
        )

    def upsert(self, df: DataFrame, order_by: Column | None = None) -> None:
        """Upsert rows by log id. If there are duplicate ids, ``order_by`` is required to pick the latest row."""
        iso_timestamps = {
            name: concat(
                replace(format_millis(col(name)), lit(" "), lit("T")), lit("Z")
            )
            for name in columns_of_type(DOCUMENT, "timestamp_ntz")
        }
        latest_records = (
            df if order_by is None else latest_per_key(df, ["log_id"], order_by)
        )
        documents = latest_records.select(*DOCUMENT).withColumns(iso_timestamps)
        documents.write.save(
            self.name,
            self.source,
            "append",
            **{"es.mapping.id": "log_id", **self.options},
        )

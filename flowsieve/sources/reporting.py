"""JDBC and Parquet implementations of the hourly rollup table used by dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.schemas import ROLLUP, ROLLUP_KEY, ROLLUP_TEXT_LENGTH, conform_to_schema
from flowsieve.sources.tables import KeyedTable, Snapshot

_TEXT = f"VARCHAR({ROLLUP_TEXT_LENGTH})"
_SQL_TYPES = {
    "timestamp_ntz": "TIMESTAMP",
    "string": _TEXT,
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
}
_REQUIRED_COLUMNS = (*ROLLUP_KEY, "total_events")


class RollupTable(Protocol):
    """A ``schemas.ROLLUP`` table with one row per hour, protocol and threat label."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def replace(self, df: DataFrame) -> int:
        """Atomically overwrite all rows, keeping the table definition, and return the number of rows written."""

    def upsert(self, df: DataFrame) -> int:
        """Atomically upsert the given groups, deleting those with zero events."""


class ParquetRollupTable(KeyedTable):
    """Parquet-backed rollup table for dashboards that query Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ROLLUP, ROLLUP_KEY)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        return super().read(snapshot).filter(col("total_events") > 0)


@dataclass(frozen=True)
class JdbcRollupTable:
    """Rollup table in a relational database. The JDBC driver must be on Spark's classpath.

    Executors load a staging table in parallel, which is then merged in a single transaction. This way,
    dashboards never see an empty table mid-load and task retries cannot violate the primary key.
    """

    spark: SparkSession
    url: str
    name: str = "hourly_traffic_rollup"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_url(cls, spark: SparkSession, url: str, **kwargs: Any) -> JdbcRollupTable:
        """Build an instance from a JDBC URL or a database URL like ``postgresql://user:password@host/database``."""
        if url.startswith("jdbc:"):
            return cls(spark, url, **kwargs)
        parsed_url = urlsplit(url)
        credentials = {"user": parsed_url.username, "password": parsed_url.password}
        properties = {
            name: unquote(value) for name, value in credentials.items() if value
        }
        sanitized_url = parsed_url._replace(netloc=parsed_url.netloc.rpartition("@")[2])
        return cls(
            spark, f"jdbc:{sanitized_url.geturl()}", properties=properties, **kwargs
        )

    def create(self) -> None:
        column_defs = ", ".join(
            f"{name} {_SQL_TYPES[dtype]}{' NOT NULL' if name in _REQUIRED_COLUMNS else ''}"
            for name, dtype in ROLLUP.items()
        )
        with self._transaction() as database:
            if not database.has_table(self.name):
                database.execute(
                    f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({', '.join(ROLLUP_KEY)}))"
                )

    def read(self) -> DataFrame:
        reader = self.spark.read.option("preferTimestampNTZ", True)
        df = reader.jdbc(self.url, self.name, properties=dict(self.properties))
        return conform_to_schema(
            df.toDF(*(name.lower() for name in df.columns)), ROLLUP
        )

    def replace(self, df: DataFrame) -> int:
        return self._load(df, keep_other_groups=False)

    def upsert(self, df: DataFrame) -> int:
        return self._load(df, keep_other_groups=True)

    def _load(self, df: DataFrame, keep_other_groups: bool) -> int:
        self.create()
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(ROLLUP)
        join_condition = " AND ".join(
            f"s.{name} = {self.name}.{name}" for name in ROLLUP_KEY
        )
        staged_keys_filter = (
            f"WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
        )
        with self._transaction() as database:
            database.execute(
                f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {self.name} WITH NO DATA"
            )
        try:
            writer = conform_to_schema(df, ROLLUP).write.option(
                "numPartitions", self.max_connections
            )
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            with self._transaction() as database:
                database.execute(
                    f"DELETE FROM {self.name} {staged_keys_filter if keep_other_groups else ''}"
                )
                return database.execute(
                    f"INSERT INTO {self.name} ({columns}) "
                    f"SELECT DISTINCT {columns} FROM {staging_table} WHERE total_events > 0"
                )
        finally:
            with self._transaction() as database:
                database.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[_Database]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            yield _Database(connection)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class _Database:
    connection: Any

    def execute(self, statement: str) -> int:
        return self.connection.createStatement().executeUpdate(statement)

    def has_table(self, name: str) -> bool:
        metadata = self.connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        schema, _, table = normalized_name.rpartition(".")
        return metadata.getTables(
            None, schema or self.connection.getSchema(), table, None
        ).next()

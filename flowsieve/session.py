"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import functools
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flowsieve.schemas import Schema, to_ddl
from flowsieve.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Random forest training shuffles gigabytes of histograms, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
    # Capturing the Python call site of every expression slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_package: set[str] = set()


def build_session(
    app_name: str = "flowsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Avoid the default of 200 state store partitions for local streams.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that the whole cluster shares."
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="flowsieve-")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/flowsieve-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, so it only needs to be installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was passed via --py-files, so the executors already have it.
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    folder = Folder(spark, shared_folder(spark))
    zip_name = f"flowsieve-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{zip_name}")
    _applications_with_package.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so executor loss cannot change its contents."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike ``checkpoint``, this allows column pruning on large, wide data."""
    path = new_workspace_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently (one thread per item by default) and return results in order."""
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))

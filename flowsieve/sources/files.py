"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import functools
import json
import posixpath
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession


def find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Return the last number in a contiguous sequence starting at 1, or 0 if it is empty.

    Uses exponential search to keep existence checks low and avoid a directory listing.
    """
    upper = 1
    while exists(upper):
        upper *= 2
    return (
        bisect.bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda number: not exists(number)
        )
        - 1
    )


class Folder:
    """A directory on HDFS, an object store or local disk, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    def _locate(self, name: str = "") -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self / name)

    @functools.cached_property
    def _fs(self) -> Any:
        return self._locate().getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._locate()).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._locate())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        directory = self._locate(subfolder)
        if not self._fs.exists(directory):
            return []
        # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(directory)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (posixpath.basename(path) for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._locate(name), target):
            raise FileExistsError(f"Another writer has published {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._locate(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically write a new JSON file, raising ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, json.dumps(value, ensure_ascii=False, indent=2))
        self.move(temp_name, name)

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored under ``name``, initializing it with ``default_factory()`` if missing."""
        if not self.exists(name):
            # If a concurrent job writes first, use its value.
            with suppress(FileExistsError):
                self.publish_json(name, default_factory())
        return self.read_json(name)

    def latest_version(self) -> tuple[int, Any]:
        """Return the latest published version number and its value, or ``(0, None)`` if there is none."""
        version = find_last_sequence_number(
            lambda number: self.exists(f"versions/{number:010d}")
        )
        return version, self.read_json(f"versions/{version:010d}") if version else None

    def publish_version(self, version: int, value: Any) -> None:
        self.publish_json(f"versions/{version:010d}", value)

    def publish_next_version(self, value: Any) -> int:
        """Publish a value as the next version and return the version number."""
        self.publish_version(version := self.latest_version()[0] + 1, value)
        return version


def read_file(spark: SparkSession, path: str) -> str:
    parent, name = posixpath.split(path)
    return Folder(spark, parent or ".").read_text(name)


def write_file(spark: SparkSession, path: str, text: str) -> None:
    parent, name = posixpath.split(path)
    Folder(spark, parent or ".").write_text(name, text)

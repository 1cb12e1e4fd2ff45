"""Folder operations and versioned output on any file system that Spark supports."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the same location first. Nothing was changed; rerun the job."""


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def unused(self, prefix: str) -> Self:
        """Return a unique child path whose name starts with ``prefix``."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Self]:
        """Yield a temporary subfolder and delete it on exit. Cleanup failures are logged, not raised."""
        folder = self.unused(prefix)
        folder.create()
        try:
            yield folder
        finally:
            try:
                self._file_system.delete(folder._hadoop_path, True)
            except Py4JError:
                logger.warning("could not remove %s", folder.path, exc_info=True)

    def glob(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted matches of ``pattern``, each as a tuple of path components relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid three Py4J calls per partition.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(tuple(path.split("/")[-depth:]) for path in joined.split("\0"))

    def names_from_last(self, pattern: str) -> Iterator[str]:
        """Iterate over matching names in descending order, fetching each lazily from the JVM."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        return (status.getPath().getName() for status in reversed(statuses))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder. The file must not already exist."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def last_bytes(self, n_bytes: int) -> bytes:
        """Read the last ``n_bytes`` of the file at this path without fetching the rest."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream.seek(
                max(
                    self._file_system.getFileStatus(self._hadoop_path).getLen()
                    - n_bytes,
                    0,
                )
            )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> datetime:
        """Return this path's last modification time in UTC."""
        epoch_millis = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)

    def copy_to(self, target: Self) -> None:
        """Copy this file or folder by streaming it to ``target``, which must not already exist."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self.spark._jsc.hadoopConfiguration()
        file_util.copy(
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
            False,
            conf,
        )

    def move_to(self, target: Self) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_latest_version(root: Folder) -> str | None:
    """Return the name of the latest published version under ``root`` without opening older version folders."""
    return next(
        (name for name in root.names_from_last("v*") if is_published(root / name)), None
    )


def is_published(version_folder: Folder) -> bool:
    """Return whether the version folder contains the commit marker."""
    return (version_folder / _PUBLISHED_MARKER).exists()


def mark_published(version_folder: Folder) -> None:
    """Write the commit marker to the version folder."""
    version_folder.write_text(_PUBLISHED_MARKER, "")


class StagedVersion:
    """The version folder after ``base_version``, invisible to readers until ``publish`` writes its commit marker.

    A job that fails before then leaves the published data unchanged, so it is safe to rerun.
    """

    def __init__(self, root: Folder, base_version: str | None) -> None:
        self._root = root
        self._base = base_version
        version_number = (
            int(base_version[1:].partition("-")[0]) + 1 if base_version else 1
        )
        self.name = f"v{version_number:09d}-{uuid.uuid4().hex[:8]}"
        self.folder = root / self.name

    def publish(self) -> None:
        """Commit this version, or raise ``ConcurrentWriteError`` if another was published since the base version."""
        if get_latest_version(self._root) != self._base:
            raise ConcurrentWriteError(
                f"{self._root.path} was changed by another writer"
            )
        mark_published(self.folder)

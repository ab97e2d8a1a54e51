"""File and folder operations on the cluster's shared file system.

Output is staged next to its destination and moved into place once complete. The previous content is archived
in a ``_superseded`` folder, which Spark's readers ignore, so no job deletes an earlier run's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"
# Holds a backup of the content being overwritten until its replacement is in place.
OUTGOING_FOLDER = "_outgoing"

_COPY_BUFFER_BYTES = 1 << 20
_MAX_PARALLEL_FS_CALLS = 8


class _FileSystem:
    """Cached Hadoop handles shared by a folder and its descendants, since each lookup takes several JVM calls."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @cached_property
    def path_class(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def client(self):
        return self.path_class(f"{self._folder}/").getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )


class SharedPath:
    """A local, HDFS or object-store path, accessed through the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, file_system: _FileSystem | None = None
    ):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._file_system = file_system or _FileSystem(spark, self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self.spark, f"{self._text}/{name}", self._file_system)
        if "/" not in name:
            child.parent = self
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def partition_value(self) -> str:
        """The value of a partition folder named ``<column>=<value>``."""
        return self.name.partition("=")[2]

    @cached_property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return SharedPath(
            self.spark, self.qualified().rpartition("/")[0], self._file_system
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Check whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Check whether this path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def children(self, prefix: str = "") -> list[SharedPath]:
        """List the entries whose names start with ``prefix``, sorted by name. A missing folder has no entries."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [self / name for name in names if name.startswith(prefix)]

    def data_entries(self) -> list[SharedPath]:
        """List this folder's entries, excluding those that Spark's readers treat as hidden."""
        return [
            entry for entry in self.children() if not entry.name.startswith(("_", "."))
        ]

    def stranded_entries(self, prefix: str = "") -> list[SharedPath]:
        """List backups left without a replacement by an interrupted overwrite. They still hold the current data."""
        return [
            entry
            for entry in (self / OUTGOING_FOLDER).children(prefix)
            if not (self / entry.name).exists()
        ]

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def is_complete(self) -> bool:
        """Check whether this folder contains the completion marker."""
        return (self / COMPLETION_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the completion marker to this folder, creating the folder if needed."""
        if not self.is_complete():
            (self / COMPLETION_MARKER).write(b"")

    def create_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def read(self) -> bytes:
        """Read a small file fully into memory."""
        with closing(self._fs.open(self._path)) as input_stream:
            return bytes(
                self._hadoop_class("io.IOUtils").readFullyToByteArray(input_stream)
            )

    def write(self, data: bytes, parts: Iterable[SharedPath] = ()) -> None:
        """Create this file from ``data`` followed by the contents of ``parts``, streamed in order."""
        with closing(self._fs.create(self._path, False)) as output_stream:
            output_stream.write(data)
            for part in parts:
                with closing(part._fs.open(part._path)) as input_stream:
                    self._hadoop_class("io.IOUtils").copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        target.parent.create_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def publish_as(self, target: SharedPath) -> None:
        """Move staged output to ``target``. Old content is archived in ``_superseded``, or restored on failure."""
        target.recover()
        if not target.exists():
            self.move_to(target)
            return
        target.move_to(target.parent / OUTGOING_FOLDER / target.name)
        try:
            self.move_to(target)
        finally:
            target.recover()

    def recover(self) -> None:
        """Resolve a pending overwrite: archive the backup if the new content is in place, otherwise restore it."""
        backup = self.parent / OUTGOING_FOLDER / self.name
        if backup.exists():
            backup.move_to(
                self.parent / SUPERSEDED_FOLDER / generate_unique_name(self.name)
                if self.exists()
                else self
            )

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging path inside this folder, and delete it recursively on exit."""
        folder = self / generate_unique_name("_staging")
        try:
            yield folder
        finally:
            folder._fs.delete(folder._path, True)

    @contextmanager
    def replacement(self) -> Iterator[SharedPath]:
        """Yield a staging path to write to, which replaces this path if the block succeeds."""
        self.recover()
        with self.parent.staging() as staging_folder:
            staged_path = staging_folder / self.name
            yield staged_path
            staged_path.publish_as(self)

    def temporary_child(self, prefix: str) -> SharedPath:
        """Create a subfolder that is deleted when the Spark application exits."""
        folder = self / generate_unique_name(prefix)
        folder.create_folder()
        folder._fs.deleteOnExit(folder._path)
        return folder

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    @cached_property
    def _path(self):
        return self._file_system.path_class(f"{self._text}/")

    @property
    def _fs(self):
        return self._file_system.client


def generate_unique_name(prefix: str) -> str:
    """Generate a unique file name from ``prefix``, a UTC timestamp and a random suffix."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def map_in_parallel[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a file system operation to each item in a thread pool, since such calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_PARALLEL_FS_CALLS) as pool:
        return list(pool.map(func, items))

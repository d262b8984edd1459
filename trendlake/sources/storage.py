"""File and folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

# By default, a file stream skips files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Most of the stored data is free text, which Spark's default codec compresses poorly.
PARQUET_CODEC = "zstd"


class Location:
    """A file or folder, accessed with the same file system and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}") if name else self._path
        return child

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically on every cluster node."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small control file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


@contextmanager
def work_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete the folder on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    folder = Location(spark, path)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            folder._files.delete(folder._path, True)


def create_process_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted at process exit.

    The library only ever deletes these folders and those from ``work_folder``.
    """
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    folder = Location(spark, path)
    folder.make_folder()
    folder._files.deleteOnExit(folder._path)
    return path

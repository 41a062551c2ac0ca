"""Directory operations on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        return [path.rpartition("/")[2] for path in self._entries(skipped=".")]

    def data_files(self) -> list[str]:
        """List the paths that Spark would read, or this path itself if it is a file."""
        return self._entries(skipped="._")

    def _entries(self, skipped: str) -> list[str]:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        paths = sorted(status.getPath().toString() for status in statuses)
        return [path for path in paths if path.rpartition("/")[2][0] not in skipped]

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        """Create the ``_SUCCESS`` marker, as Spark's writers do on completion."""
        self._files.create((self / "_SUCCESS")._path).close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file at this path, which must not already exist."""
        temp_file = (
            Folder(self.spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_temporary(self) -> "Folder":
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return self

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new, randomly named subdirectory and delete it when the context exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create_temporary()
        try:
            yield temp_dir
        finally:
            temp_dir._files.cancelDeleteOnExit(temp_dir._path)
            temp_dir._files.delete(temp_dir._path, True)

"""Small-file operations on any file system that Spark can access."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, data: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def publish_as(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist, so that readers never see a partial write.

        The existence check and the rename are separate steps, so this only guards against
        concurrent writers if the file system's rename also refuses to overwrite.
        """
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot publish {self} as {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

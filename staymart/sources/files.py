"""Directory and small-file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match `pattern`."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(match.getPath().toString() for match in matches)

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fail without overwriting if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, unique directory path made of `prefix` and a random suffix.

    These directories are the only paths this library ever deletes, and only in the run that created them.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}{uuid.uuid4().hex[:16]}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

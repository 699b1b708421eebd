"""File and directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@cache
def _get_hadoop_path_and_conf(context: SparkContext) -> tuple:
    """Return the Hadoop ``Path`` class and configuration; PySpark has no public API for them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        path_class, hadoop_conf = _get_hadoop_path_and_conf(spark.sparkContext)
        self._handle = path_class(self.path)
        self._fs = self._handle.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._handle).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def folders(self) -> list[str]:
        """Like ``names``, but return only subdirectories."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in the directory, keyed by name."""
        return {entry.getPath().getName(): entry.getLen() for entry in self._entries()}

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the file does not exist."""
        statuses = self._fs.globStatus(self._handle)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._handle).toUri().toString()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._handle)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named path that the caller has just created."""
        self._fs.delete(self._handle, True)

    def _entries(self) -> list:
        return list(self._fs.listStatus(self._handle)) if self.exists() else []


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory without a ``_SUCCESS`` marker.

    No marker is needed because readers only get the path once the write is complete.
    Zstandard halves the size of hexadecimal keys, which Snappy cannot compress.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.option("compression", "zstd").parquet(path)

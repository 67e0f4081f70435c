"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import secrets
import uuid

from pyspark.sql import DataFrameWriter, SparkSession


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files using a random application attempt ID.

    By default, all appends to a path share one temporary directory, so the next append would also
    commit the completed task output of a killed job.
    """
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).mode(
        "append"
    ).parquet(path)


class Folder:
    """A directory or single file on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def exists(self) -> bool:
        return self.has("")

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._resolve("")).isFile()

    def size(self) -> int:
        return self._fs.getContentSummary(self._resolve("")).getLength()

    def is_empty(self) -> bool:
        """Return whether the directory is empty or does not exist."""
        return (
            not self.exists()
            or not self._fs.listStatusIterator(self._resolve("")).hasNext()
        )

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def names(self, name: str = "") -> list[str]:
        """List the entry names under `name` (default: this directory), or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._resolve(name)) if self.has(name) else []
        return [entry.getPath().getName() for entry in entries]

    def partition_columns(self) -> set[str]:
        """Return the partition columns found in `column=value` entries. The glob avoids fetching other entries."""
        return {
            entry.getPath().getName().partition("=")[0]
            for entry in self._fs.globStatus(self._resolve("*=*"))
        }

    def subfolders(self, name: str) -> list["Folder"]:
        """List the subdirectories under `name`, or an empty list if it does not exist."""
        return [
            Folder(self._spark, f"{self.path}/{name}/{entry}")
            for entry in self.names(name)
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{name}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._resolve(name)):
            raise OSError(f"Could not create {self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named directory created by this run. Only these directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/noontable-{uuid.uuid4().hex}")
        self.create()

    def discard(self, name: str = "") -> None:
        """Recursively delete the entry `name`, or the whole directory by default."""
        self._fs.delete(self._resolve(name), True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._resolve(""))

"""Hadoop FileSystem helpers for small metadata files, using the Spark session's configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system. None of its methods deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str | None = None) -> bool:
        """Return whether the path exists, or whether its child ``name`` exists if given."""
        return self._system.exists(
            self._new_path(self._path, name) if name else self._path
        )

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self._system.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, as reported by the file system."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def leaves(self) -> list[str]:
        """Recursively list the full paths of all files and empty directories, including hidden ones.

        Each directory level needs only a few JVM calls, regardless of how many entries it has.
        """
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_scala_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        visited, current_level = [], to_paths(self._system.listStatus(self._path))
        while new_paths := set(
            to_scala_seq(current_level).mkString("\0").split("\0")
        ) - {"", *visited}:
            visited += new_paths
            current_level = to_paths(self._system.listStatus(current_level))
        return sorted(set(visited) - {path.rpartition("/")[0] for path in visited})

    def copy_to(self, target: HadoopPath) -> None:
        """Copy this file to ``target``, which must not already exist."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            self._system.getConf(),
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target = self._new_path(self._path, name)
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(target.toString())


class OwnedDirectory(HadoopPath):
    """A uniquely named directory written only by this process, and so the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the directory if it exists."""
        if not self._system.delete(self._path, True) and self.exists():
            raise OSError(f"could not remove {self.path}")

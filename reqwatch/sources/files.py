"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the file system that contains ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names visible to Spark and Hive, or an empty list if ``directory`` is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_or_merge(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, merging recursively if ``target`` is an existing directory."""
        if self.exists(target) and not self.is_file(target):
            for name in self.names(source):
                self.move_or_merge(f"{source}/{name}", f"{target}/{name}")
        else:
            self.move(source, target)

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))

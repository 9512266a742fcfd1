"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the names of the files and folders directly inside ``folder``."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder. The path must exist."""
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._system.globStatus(self._path(pattern)) or ())

    def size_of(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, including subfolders."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise :class:`FileExistsError` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)


class UniqueFolder:
    """A folder with a unique, random name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

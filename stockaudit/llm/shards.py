"""Folders of shard files written directly by tasks, safe against task retries and executor loss.

Each task attempt writes uniquely named files, which stay hidden until complete. Only files listed in
the folder's manifest are valid. The manifest is a Parquet table, for which Spark commits one attempt per task.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stockaudit.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class ShardFolder:
    """A folder on storage shared by all executors, identified by its fully qualified ``uri``."""

    uri: str

    @contextmanager
    def create(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Create a shard file and yield its name and output stream. Must be called from within a task."""
        fs, path = self._locate()
        name = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/.{name}", compression=None, buffer_size=1024**2
        ) as stream:
            yield name, stream
        fs.move(f"{path}/.{name}", f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a shard file for random-access reads."""
        fs, path = self._locate()
        return fs.open_input_file(f"{path}/{name}")

    def commit(self, files_df: DataFrame) -> DataFrame:
        """Execute the plan that writes the files and save its output as the manifest. Fails if one already exists."""
        files_df.write.parquet(f"{self.uri}/manifest")
        return self.manifest(files_df.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, which has one row per committed file."""
        return spark.read.parquet(f"{self.uri}/manifest")

    def _locate(self) -> tuple[FileSystem, str]:
        uri = (
            "s3:" + self.uri.removeprefix("s3a:")
            if self.uri.startswith("s3a:")
            else self.uri
        )
        return FileSystem.from_uri(quote(uri, safe="/:@"))


def resolve_shard_folder(spark: SparkSession, path: str) -> ShardFolder:
    """Resolve a path to a shard folder the same way Spark's readers and writers would."""
    return ShardFolder(HadoopFileSystem(spark, str(path)).absolute(str(path)))


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition manifest rows by file. The rows are tiny, so Spark would otherwise put them in few partitions."""
    return files_df.repartitionByRange(max(1, files_df.count()), "file")

"""Versioned Parquet tables with atomic commits, following the write-audit-publish pattern.

Spark cannot roll back a write, and an overwrite deletes the old files before the new ones exist.
Jobs therefore write each result to a new folder, then commit a small manifest that maps each table
to its folders::

    <store>/data/<table>-<random>/    immutable Parquet files
    <store>/versions/<number>.json    manifest: table schemas and folders, job progress, a log entry

Readers use the latest version, so updates are atomic across tables even if a job fails. Commits are
metadata-only, so their cost is independent of data size. A store supports a single writer at a time.
Superseded folders are retained because readers may still be using them.
"""

import copy
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from stockaudit.operators.focus import KeyBloomFilter
from stockaudit.operators.shaping import range_partition_and_sort
from stockaudit.schemas import (
    LONG,
    conform_to_schema,
    build_schema,
    replace_varchar_with_string,
)
from stockaudit.sources.files import HadoopFileSystem, UniqueFolder
from stockaudit.sources.scratch import get_shared_folder

# When an append leaves a table with more parts than this, the newer parts are compacted.
MAX_PARTS = 16
# Target row group size for sorted tables, since a row group is the smallest unit that a scan can skip.
SORTED_ROW_GROUP_BYTES = 4 * 1024**2
FILE_PATH = "_metadata.file_path"
FILE_NAME = "_metadata.file_name"


class SchemaMismatchError(ValueError):
    """Raised when a table's declared columns, types or widths differ from its stored schema."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    A table with ``merge`` is merge-on-read: it is stored as a base part plus appended deltas, so small
    changes do not rewrite it. ``merge`` combines rows with the same ``key`` across consecutive parts; each
    appended part must already be merged internally. Each part is sorted by ``sorted_by`` and written with
    the Parquet codec ``compression``, which defaults to the session's codec.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: Sequence[str] = ()
    compression: str | None = None

    def unmerged(self) -> "Table":
        """Return a definition that reads all parts without merging, so callers can filter before they merge."""
        return Table(self.name, self.schema)

    def corrected(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge ``delta_df`` into ``base_df``. For small deltas, a Bloom filter avoids shuffling unaffected rows."""
        flagged_df = KeyBloomFilter(delta_df).mark(
            base_df, xxhash64(*self.key), "_concerned"
        )
        affected_df, unaffected_df = (
            flagged_df.filter(condition).drop("_concerned")
            for condition in ("_concerned", "NOT _concerned")
        )
        return unaffected_df.unionByName(
            conform_to_schema(
                self.merge(affected_df.unionByName(delta_df)), self.schema, self.name
            )
        )


class Store:
    """The tables of one job in ``folder``. Without one, they are as temporary as ``spark.checkpoint.dir`` is."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else UniqueFolder(spark, get_shared_folder(spark), "store").path
        )
        self.files = HadoopFileSystem(spark, self.folder)
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest version number, or 0. Versions are contiguous, which allows an exponential search."""
        step = 1
        while self.files.exists(self._version_path(self._last_seen + step)):
            self._last_seen, step = self._last_seen + step, 2 * step
        while step := step // 2:
            if self.files.exists(self._version_path(self._last_seen + step)):
                self._last_seen += step
        return self._last_seen

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables in the store."""
        return sorted(self._current()["tables"])

    def declaration(
        self, table_name: str, merged_tables: Iterable[Table] = ()
    ) -> Table:
        """Return a stored table's definition. Merge-on-read tables must be supplied in ``merged_tables``."""
        metadata = self._current()["tables"][table_name]
        if not metadata["is_merged"]:
            return Table(table_name, StructType.fromJson(metadata["schema"]))
        for table in merged_tables:
            if table.name == table_name:
                return table
        raise LookupError(
            f"{table_name} holds corrections, and can be read only with the declaration that merges them"
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Raise :class:`SchemaMismatchError` if its stored schema differs."""
        return _get_table_metadata(table, self._current()["tables"]) is not None

    def progress(self) -> dict:
        """Return the job's last committed progress state."""
        return self._current()["progress"]

    def pin(self, **parameters: str | None) -> None:
        """Record the job parameters on first use. Raise :class:`ValueError` if later calls pass different values."""
        pinned_parameters = self.progress().get("parameters")
        if pinned_parameters is None:
            with self.update() as update:
                update.progress["parameters"] = parameters
        elif pinned_parameters != parameters:
            raise ValueError(
                f"{self.folder} holds tables for {pinned_parameters}, not for {parameters}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later updates do not affect the result."""
        metadata = _get_table_metadata(table, self._current()["tables"])
        if metadata is None:
            raise LookupError(f"{self.folder} has no table {table.name}")
        return self.read_folders(table, metadata["parts"].values(), metadata["dropped"])

    def read_folders(
        self, table: Table, folders: Iterable[str | None], dropped: dict | None = None
    ) -> DataFrame:
        """Read the given data folders, committed or not, excluding the files listed for each in ``dropped``."""
        folders = [folder for folder in folders if folder]

        def scan(part_folders: list[str]) -> DataFrame:
            df = self.spark.read.schema(
                replace_varchar_with_string(table.schema)
            ).parquet(*map(self.data_path, part_folders))
            dropped_files = [
                name
                for folder in part_folders
                for name in (dropped or {}).get(folder, [])
            ]
            return df.filter(~_file_name_filter(dropped_files)) if dropped_files else df

        if not folders:
            return self.spark.createDataFrame(
                [], replace_varchar_with_string(table.schema)
            ).limit(0)
        if table.merge and len(folders) > 1:
            return table.corrected(scan(folders[:1]), scan(folders[1:]))
        return scan(folders)

    def log(self, entry_schema: StructType) -> DataFrame:
        """Return the log entries of all updates, each with its ``version``."""
        reader = self.spark.read.schema(build_schema(version=LONG, log=entry_schema))
        return (
            reader.json(f"{self.folder}/versions")
            .filter("log IS NOT NULL")
            .select("version", "log.*")
        )

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage changes and commit them atomically on exit. If the block raises, its writes are rolled back."""
        current_manifest = self._current()
        update = Update(self, current_manifest)
        try:
            yield update
        except Exception:
            update.roll_back()
            raise
        next_version = current_manifest["version"] + 1
        manifest = {
            "version": next_version,
            "tables": update.tables,
            "progress": update.progress,
            "log": update.log,
        }
        self.files.create_text(
            self._version_path(next_version), json.dumps(manifest, default=str)
        )

    def write_split(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        """Write ``df`` partitioned in one pass and return each value's folder, for use with :meth:`Update.add_part`.

        Partition values must be plain words, numbers or dates. The partition column is not stored in the files.
        """
        folder = self.new_folder(partition_column)
        try:
            df.write.partitionBy(partition_column).parquet(folder.path)
        except Exception:
            folder.discard()
            raise
        partition_names = [
            name
            for name in self.files.names_in(folder.path)
            if name.startswith(f"{partition_column}=")
        ]
        return {
            name.removeprefix(f"{partition_column}="): f"{folder.name}/{name}"
            for name in partition_names
        }

    def replace_split(
        self, df: DataFrame, partition_column: str, tables: dict[str, Table]
    ) -> None:
        """Atomically overwrite each table with the rows whose ``partition_column`` equals its key in ``tables``."""
        folders = self.write_split(df, partition_column)
        with self.update() as update:
            for partition_value, table in tables.items():
                update.truncate(table)
                update.add_part(table, folders.get(partition_value))

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. They are safe to delete while no job or reader is running."""
        table_metadata = self._current()["tables"].values()
        referenced = {
            folder.partition("/")[0]
            for metadata in table_metadata
            for folder in metadata["parts"].values()
            if folder
        }
        folder_names = (
            self.files.names_in(self.data_path(""))
            if self.files.exists(self.data_path(""))
            else []
        )
        return sorted(
            self.data_path(name) for name in folder_names if name not in referenced
        )

    def new_folder(self, prefix: str) -> UniqueFolder:
        """Return a new, uniquely named data folder that no table references yet."""
        return UniqueFolder(self.spark, f"{self.folder}/data", prefix)

    def data_path(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.folder}/data/{folder}"

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:012d}.json"

    def _current(self) -> dict:
        if version := self.version():
            return json.loads(self.files.read_text(self._version_path(version)))
        return {"version": 0, "tables": {}, "progress": {}}


class Update:
    """A transaction whose changes are not visible to readers until :meth:`Store.update` commits it.

    ``progress`` carries over to later updates; ``log`` is this update's entry in :meth:`Store.log`.
    """

    def __init__(self, store: Store, start: dict) -> None:
        self.store = store
        self._start = start
        self._written: list[UniqueFolder] = []
        self.roll_back()

    def roll_back(self) -> None:
        """Reset to the starting version and delete the folders written by this update."""
        self.tables: dict = copy.deepcopy(self._start["tables"])
        self.progress: dict = copy.deepcopy(self._start["progress"])
        self.log: dict | None = None
        while self._written:
            self._written.pop().discard()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist. Raise :class:`SchemaMismatchError` on a schema conflict."""
        if _get_table_metadata(table, self.tables) is None:
            definition = {
                "schema": table.schema.jsonValue(),
                "is_merged": bool(table.merge),
            }
            self.tables[table.name] = {**definition, "parts": {}, "dropped": {}}

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, keeping its schema."""
        self.create(table)
        self.tables[table.name].update(parts={}, dropped={})

    def has_files(self, table: Table) -> bool:
        """Return whether the table has any parts, even empty ones."""
        return bool(self.tables.get(table.name, {}).get("parts"))

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this update's uncommitted changes."""
        metadata = _get_table_metadata(table, self.tables)
        return self.store.read_folders(
            table, metadata["parts"].values(), metadata["dropped"]
        )

    def take_files(
        self, table: Table, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Logically delete the files containing rows selected by ``filter_rows`` and return all their rows.

        Only for tables without ``merge``. The files remain in storage, and the caller must re-append any rows to keep.
        """
        self.create(table)
        df = self.read(table)
        metadata = self.tables[table.name]
        if not self.has_files(table):
            return df
        matched_paths = [
            path
            for (path,) in filter_rows(df.select("*", FILE_PATH))
            .select("file_path")
            .distinct()
            .collect()
        ]
        matched_files = []
        for part_name, folder in list(metadata["parts"].items()):
            if file_names := [
                path.rpartition("/")[2]
                for path in matched_paths
                if f"/{folder}/" in path
            ]:
                matched_files += file_names
                dropped_files = metadata["dropped"][folder] = (
                    metadata["dropped"].get(folder, []) + file_names
                )
                if len(dropped_files) == self.store.files.count_matches(
                    self.store.data_path(f"{folder}/*.parquet")
                ):
                    del metadata["parts"][part_name], metadata["dropped"][folder]
        return (
            df.filter(_file_name_filter(matched_files))
            if matched_files
            else df.limit(0)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new part of the table and return the rows read back from storage."""
        folder = self._write_part(table, df)
        if len(self.tables[table.name]["parts"]) > MAX_PARTS:
            self._join_newer_parts(table)
        return self.store.read_folders(table, [folder])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        self.truncate(table)
        return self.append(table, df)

    def add_part(
        self, table: Table, folder: str | None, part_name: str | None = None
    ) -> None:
        """Register a written folder as a part, replacing any part with the same name. A ``None`` folder has no rows."""
        self.create(table)
        if part_name or folder:
            self.tables[table.name]["parts"][part_name or folder] = folder

    def keep_parts(self, table: Table, names: Iterable[str]) -> None:
        """Remove all parts from the table except those in ``names``."""
        self.create(table)
        metadata = self.tables[table.name]
        metadata["parts"] = {name: metadata["parts"][name] for name in names}

    def _write_part(self, table: Table, df: DataFrame) -> str:
        self.create(table)
        folder = self.store.new_folder(table.name)
        self._written.append(folder)
        df = conform_to_schema(df, table.schema, table.name)
        if table.sorted_by:
            writer = range_partition_and_sort(df, table.sorted_by).write.option(
                "parquet.block.size", SORTED_ROW_GROUP_BYTES
            )
        else:
            writer = df.write
        writer.parquet(folder.path, compression=table.compression)
        self.add_part(table, folder.name)
        return folder.name

    def _join_newer_parts(self, table: Table) -> None:
        """Compact the newer parts into one, starting at the first that is no larger than all later parts combined.

        This limits write amplification as the table grows: a row is rewritten only when its part would at least double.
        """
        parts = self.tables[table.name]["parts"]
        sizes = [
            self.store.files.size_of(self.store.data_path(folder))
            for folder in parts.values()
        ]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start_index is not None:
            folders = [parts.pop(name) for name in list(parts)[start_index:]]
            dropped = {
                folder: self.tables[table.name]["dropped"].pop(folder, [])
                for folder in folders
            }
            self._write_part(table, self.store.read_folders(table, folders, dropped))


def _get_table_metadata(table: Table, tables: dict) -> dict | None:
    """Return the table's manifest entry, if any, after checking that the declared schema matches the stored one."""
    metadata = tables.get(table.name)
    if (
        metadata
        and (stored_schema := StructType.fromJson(metadata["schema"]).simpleString())
        != table.schema.simpleString()
    ):
        raise SchemaMismatchError(
            f"{table.name} was created as {stored_schema}, not as {table.schema.simpleString()}"
        )
    return metadata


def _file_name_filter(names: Iterable[str]) -> Column:
    """Build a predicate that prunes files before they are opened. The names are Spark-generated and need no escaping."""
    return expr(f"{FILE_NAME} IN ({', '.join(map(repr, names))})")

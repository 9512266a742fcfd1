"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from stockaudit.schemas import INPUT_SCHEMAS, conform_to_schema
from stockaudit.sources.columns import (
    validate_file_columns,
    fail_on_missing_columns,
    with_sentinel_defaults,
)
from stockaudit.sources.configuration import compute_fingerprint
from stockaudit.sources.files import HadoopFileSystem

# A backlog larger than this is split across multiple micro-batches.
MAX_BATCH_BYTES = 64 * 1024**3


class InputTables:
    """The input tables in ``data_dir``, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def stock(self) -> DataFrame:
        """The stock snapshot: 13 attributes and 13 quantity buckets, with no primary key."""
        return self.read("batch_stock")

    @cached_property
    def stock_version(self) -> str:
        """Fingerprint used to detect whether the stock has changed since a job's stored tables were built."""
        return self.version("batch_stock")

    @cached_property
    def allowed(self) -> DataFrame:
        """The manually maintained allow-list of stock categories per sales organisation."""
        return self.read("allowed_categories")

    @cached_property
    def catalog(self) -> DataFrame:
        """The manually maintained mapping of rule codes to labels."""
        return self.read("rule_catalog")

    @cached_property
    def postings(self) -> DataFrame:
        """Stock movements since the stock snapshot."""
        return self.read("stock_postings")

    @cached_property
    def export_lines(self) -> DataFrame:
        """Raw text lines from another site's stock export."""
        return self.read("stock_export_lines")

    @cached_property
    def headers(self) -> DataFrame:
        """The four order header columns used to load the extract."""
        return self.read("order_headers")

    @cached_property
    def extract(self) -> DataFrame:
        """The existing order extract from previous loads."""
        return self.read("order_extract")

    @cached_property
    def changes(self) -> DataFrame:
        """The change feed of order inserts, updates and deletes."""
        return self.read("order_changes")

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, failing if any of its files is missing a column."""
        schema = INPUT_SCHEMAS[table_name]
        path = self._path(table_name)
        validate_file_columns(self.spark, path, schema, table_name)
        return conform_to_schema(
            self.spark.read.schema(schema).parquet(path), schema, table_name
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema. The stream fails if a file is missing a column."""
        schema = INPUT_SCHEMAS[table_name]
        path = self._path(table_name)
        validate_file_columns(self.spark, path, schema, table_name)
        if not HadoopFileSystem(self.spark, path).is_folder(path):
            # The file stream source only accepts a single file as a glob pattern, so wrap the name in braces.
            path = self._path("{" + table_name + "}")
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        )
        # Use a large maxFileAge so that files with old modification times are not skipped.
        reader = self.spark.readStream.schema(with_sentinel_defaults(schema)).options(
            maxFileAge="36500d", **rate_limit
        )
        return fail_on_missing_columns(reader.parquet(path), schema, table_name)

    def version(self, table_name: str) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Only file metadata is read."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path(table_name))
        )
        return compute_fingerprint(
            files_df.select(
                substring_index("path", "/", -1).alias("name"),
                "length",
                "modificationTime",
            )
        )

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"


def scan_scoped(
    stock_df: DataFrame, material_type: str | None = None, sales_org: str | None = None
) -> DataFrame:
    """Filter by material type and sales organisation. ``None`` disables the filter on that column."""
    for column, value in (("material_type", material_type), ("sales_org", sales_org)):
        if value is not None:
            stock_df = stock_df.filter(col(column) == value)
    return stock_df

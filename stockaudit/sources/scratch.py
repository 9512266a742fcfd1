"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import itertools
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockaudit.sources.files import HadoopFileSystem, UniqueFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            HadoopFileSystem(spark, configured_dir).absolute(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="stockaudit-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet, which is more compact for wide rows and supports column pruning.

    Unlike a checkpoint, the output is not cleaned up when it is no longer referenced.
    """
    spark = df.sparkSession
    path = UniqueFolder(spark, get_shared_folder(spark), "table").path
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, deleted when the block exits.

    Use this instead of checkpoints in iterative algorithms. A checkpoint inherits its plan's size estimate,
    and each join multiplies those estimates, so after a dozen iterations Spark spends minutes on numbers
    with millions of digits. A table read back from storage reports its actual size.
    """
    folder = UniqueFolder(spark, get_shared_folder(spark), "tables")
    table_ids = itertools.count()

    def materialize_table(df: DataFrame) -> DataFrame:
        path = f"{folder.path}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_table
    finally:
        folder.discard()

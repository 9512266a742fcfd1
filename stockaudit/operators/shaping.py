"""Operations that add missing columns to, union, limit or repartition DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id, xxhash64


def fill_missing_columns(
    df: DataFrame, columns: Sequence[str], fill_value: str = ""
) -> DataFrame:
    """Select exactly ``columns``, filling any that ``df`` lacks with ``fill_value`` rather than null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            name if name in existing_cols else lit(fill_value).alias(name)
            for name in columns
        ]
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name and deduplicate the result."""
    return reduce(DataFrame.unionByName, dfs).distinct()


def limit_rows(
    df: DataFrame, limit: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return up to ``limit`` rows: the first by ``order_by`` if given, otherwise arbitrary ones."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, so that reads and updates can skip most files.

    A hash of the row and its partition id breaks ties, which lets a hot key span several files.
    """
    salted_df = df.withColumn("_tie", xxhash64("*", spark_partition_id()))
    return (
        salted_df.repartitionByRange(*keys, "_tie")
        .sortWithinPartitions(*keys)
        .drop("_tie")
    )

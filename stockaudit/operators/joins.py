"""Equi-joins for referential integrity checks. Null keys never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockaudit.functions.rows import SORT_PREFIX, sort_prefix
from stockaudit.operators.skew import join_group_aggregates, lookup


def join_labels(df: DataFrame, labels_df: DataFrame, on: str) -> DataFrame:
    """Join each row to every label for its code. Rows with an unknown code are dropped."""
    return lookup(df, labels_df.dropna(subset=[on]), [on], "inner")


def expand_expected(
    entities_df: DataFrame, required_df: DataFrame, on: str
) -> DataFrame:
    """Expand each entity to one row per distinct matching entry in ``required_df``."""
    return lookup(
        entities_df, required_df.dropna(subset=[on]).distinct(), [on], "inner"
    )


def find_missing_combinations(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``expected_df`` whose keys are missing from ``actual_df``.

    Both sides may be large. ``actual_df`` is reduced to its distinct keys first; ``expected_df`` should
    already be deduplicated, with few rows per key.
    """
    # Unlike distinct(), groupBy preserves the order of its keys, and the join sorts in that order.
    actual_keys_df = (
        actual_df.dropna(subset=list(keys)).groupBy(sort_prefix(keys), *keys).count()
    )
    missing_df = expected_df.select(sort_prefix(keys), "*").join(
        actual_keys_df, [SORT_PREFIX, *keys], "left_anti"
    )
    return missing_df.select(*expected_df.columns)


def find_orphan_rows(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are missing from the materialized table ``parent_df``."""
    return lookup(df, _distinct_keys(parent_df, keys), keys, "left_anti")


def mark_orphans(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column that flags the rows :func:`find_orphan_rows` would return."""
    parent_keys_df = _distinct_keys(parent_df, keys).withColumn(output_col, lit(False))
    return lookup(df, parent_keys_df, keys).withColumn(
        output_col, col(output_col).isNull()
    )


def exclude_flagged(
    df: DataFrame, flagged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose keys appear in ``flagged_df``. Both sides may be large and skewed."""
    return join_group_aggregates(
        df, _distinct_keys(flagged_df, keys), keys, "left_anti"
    )


def rows_with_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose computed key is in the single-column ``keys_df``. Both sides may be large and skewed."""
    distinct_keys_df = _distinct_keys(keys_df.toDF("_wanted"), ["_wanted"])
    return join_group_aggregates(
        df.withColumn("_wanted", key), distinct_keys_df, ["_wanted"], "left_semi"
    ).drop("_wanted")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to the materialized table ``keys_df``, skipping files outside the range of its first column."""
    leading_key = keys_df.columns[0]
    min_key, max_key = keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
    return lookup(
        df.filter(col(leading_key).between(min_key, max_key)),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).dropna().distinct()

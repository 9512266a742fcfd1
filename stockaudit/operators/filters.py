"""Row filters. Rows whose predicate evaluates to null are always dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockaudit.functions.rows import all_zero, any_nonzero
from stockaudit.functions.text import ASCII_DIGITS_PATTERN, has_space, is_numeric


def filter_flag(df: DataFrame, column: str, flag_value: str, is_set: bool) -> DataFrame:
    """Keep rows whose flag equals ``flag_value``, or differs from it if ``is_set=False``. Nulls match neither."""
    is_flagged = col(column) == flag_value
    return df.filter(is_flagged if is_set else ~is_flagged)


def filter_all_zero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows in which every measure is exactly 0."""
    return df.filter(all_zero(measures))


def filter_any_nonzero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep rows in which at least one measure is neither null nor 0."""
    return df.filter(any_nonzero(measures))


def filter_contains_space(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` contains a space."""
    return df.filter(has_space(column))


def filter_numeric_ids(
    df: DataFrame, column: str, pattern: str = ASCII_DIGITS_PATTERN
) -> DataFrame:
    """Keep rows whose ``column`` is numeric according to ``pattern``."""
    return df.filter(is_numeric(column, pattern))

"""Row-level predicates for the stock audit. Each evaluates to true or false, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from stockaudit.functions import text
from stockaudit.functions.rows import all_zero, any_nonzero, any_null, null_as_false
from stockaudit.schemas import BUCKETS, SLOT_COLUMNS, SLOT_AND_ID_COLUMNS

# Deletion flag of a blocked batch. Any other string, including lowercase x, means open.
BLOCKED_FLAG = "X"


def slot_key() -> Column:
    """Concatenate material, grid value and category. Different slots can collide on the same key."""
    return text.composite_key(*SLOT_COLUMNS)


def is_numeric_id(numeric_pattern: str = text.ASCII_DIGITS_PATTERN) -> Column:
    """True if the entire batch id is numeric; by default, one or more ASCII digits."""
    return null_as_false(text.is_numeric("batch_id", numeric_pattern))


def id_contains_space() -> Column:
    """True if the batch id contains a space."""
    return null_as_false(text.has_space("batch_id"))


def wrong_ending() -> Column:
    """True if the batch id does not end with the first and last character of its stock category."""
    return null_as_false(
        text.fixed_suffix("batch_id") != text.category_suffix("stock_category")
    )


def is_numeric_or_spaced_id(numeric_pattern: str = text.ASCII_DIGITS_PATTERN) -> Column:
    """True if the batch id is numeric or contains a space. Neither check depends on the category."""
    return id_contains_space() | is_numeric_id(numeric_pattern)


def is_malformed_id(numeric_pattern: str = text.ASCII_DIGITS_PATTERN) -> Column:
    """True if the batch id is numeric, contains a space or has the wrong suffix."""
    return wrong_ending() | is_numeric_or_spaced_id(numeric_pattern)


def well_formed(is_malformed: Column) -> Column:
    """True if the row cannot be matched to a malformed batch.

    Batches are keyed by slot and id, and null keys never match. A malformed row with a null in
    any of those columns therefore also counts as well-formed.
    """
    return ~is_malformed | any_null(SLOT_AND_ID_COLUMNS)


def is_blocked() -> Column:
    """True if the batch is marked for deletion."""
    return null_as_false(col("deletion_flag") == BLOCKED_FLAG)


def is_open() -> Column:
    """True if the batch is not marked for deletion. A null flag is neither open nor blocked."""
    return null_as_false(col("deletion_flag") != BLOCKED_FLAG)


def is_usable(numeric_pattern: str = text.ASCII_DIGITS_PATTERN) -> Column:
    """True if the batch is open and its id is not malformed."""
    return is_open() & ~is_malformed_id(numeric_pattern)


def has_stock() -> Column:
    """True if any bucket is nonzero, including negative. Apply to aggregated totals, not to raw rows."""
    return null_as_false(any_nonzero(BUCKETS))


def is_empty() -> Column:
    """True if every bucket is exactly 0. A mix of zeros and nulls is neither empty nor stocked."""
    return null_as_false(all_zero(BUCKETS))


def has_valuation_mismatch() -> Column:
    """True if the grid value does not end with the valuation type."""
    return null_as_false(text.suffix_mismatch("grid_value", "valuation_type"))

"""String expressions. Comparisons are exact, lengths are in code points and nulls propagate."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    endswith,
    lit,
    regexp_replace,
    rlike,
    startswith,
    substring,
    translate,
    trim,
)

ColumnOrName = Column | str

# Numeric formats: digits only, or a signed decimal with no leading zeros and an optional exponent.
ASCII_DIGITS_PATTERN = "[0-9]+"
DECIMAL_NUMBER_PATTERN = r"[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?([Ee][+-]?[0-9]+)?"


def trim_blanks(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (U+0020). Tabs and non-breaking spaces are preserved."""
    return trim(text)


def composite_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts without a separator; null if any part is null."""
    return concat(*parts)


def fixed_suffix(text: ColumnOrName, length: int = 2) -> Column:
    """Return the last ``length`` characters, or the whole string if it is shorter."""
    return substring(text, -length, length)


def category_suffix(category: ColumnOrName) -> Column:
    """Concatenate the first and last characters: ``A01`` gives ``A1`` and ``Z`` gives ``ZZ``."""
    return concat(substring(category, 1, 1), fixed_suffix(category, 1))


def suffix_mismatch(text: ColumnOrName, suffix: ColumnOrName) -> Column:
    """True if ``text`` does not end with ``suffix``."""
    return ~endswith(text, suffix)


def is_numeric(text: ColumnOrName, pattern: str = ASCII_DIGITS_PATTERN) -> Column:
    """True if the entire string matches the numeric ``pattern``; by default, ASCII digits only."""
    # Anchored with \z because $ would also match before a trailing line feed.
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def has_space(text: ColumnOrName) -> Column:
    """True if the string contains a space (U+0020)."""
    return contains(text, lit(" "))


def is_padded(text: ColumnOrName) -> Column:
    """True if the string starts or ends with a space (U+0020)."""
    return startswith(text, lit(" ")) | endswith(text, lit(" "))


def format_count(count: Column, text: str) -> Column:
    """Format a count as plain digits followed by ``text``."""
    return concat(count.cast("string"), lit(text))


def text_shape(text: ColumnOrName) -> Column:
    """Return a string's format mask: ``9`` per digit, ``A`` or ``a`` per letter, ``_`` per space, else ``?``."""
    source_chars = string.digits + string.ascii_uppercase + string.ascii_lowercase + " "
    mask_chars = "9" * 10 + "A" * 26 + "a" * 26 + "_"
    return translate(
        regexp_replace(text, "[^0-9A-Za-z ]", "?"), source_chars, mask_chars
    )

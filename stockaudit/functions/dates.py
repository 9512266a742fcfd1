"""Date expressions that are independent of the session time zone and parser settings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    rlike,
    trunc,
    unix_seconds,
    when,
)

from stockaudit.functions.text import ColumnOrName

SECONDS_PER_DAY = 86_400
# Captures the year (1900 or later), month and day of a yyyyMMdd string.
COMPACT_DATE_PATTERN = r"\A(19[0-9]{2}|[2-9][0-9]{3})([0-9]{2})([0-9]{2})\z"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def compact_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; null if it is invalid or before 1900."""
    iso_date = regexp_replace(text, COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(rlike(text, lit(COMPACT_DATE_PATTERN)), iso_date.try_cast("date"))

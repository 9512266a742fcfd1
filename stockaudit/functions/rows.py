"""Row-level expressions over multiple columns.

Wide expressions are built as SQL strings, which take one JVM call instead of one per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when, xxhash64

SORT_PREFIX = "_sort_prefix"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def all_zero(measures: Iterable[str]) -> Column:
    """True if every measure is 0. The result is null if some measures are null and the rest are 0."""
    return expr(" AND ".join(f"{quoted(name)} = 0" for name in measures))


def any_nonzero(measures: Iterable[str]) -> Column:
    """True if any measure is nonzero. Measures are checked separately, so they never cancel out."""
    return expr(" OR ".join(f"{quoted(name)} <> 0" for name in measures))


def any_null(columns: Iterable[str]) -> Column:
    """True if any column is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return expr(f"xxhash64({int(seed)}L, {hash_args})")


def sort_prefix(keys: Iterable[str]) -> Column:
    """Return a hash column, aliased ``SORT_PREFIX``, to prepend to window or shuffle join keys.

    Spark sorts on the first eight bytes of the first key and compares full rows only on a tie.
    Zero-padded numbers always tie. Their hashes rarely do, and equal keys still sort together.
    """
    return xxhash64(*keys).alias(SORT_PREFIX)


def matched_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or ``''`` if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )

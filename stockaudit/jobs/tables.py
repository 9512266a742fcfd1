"""Basic operations on stored tables. Each write runs as a single store update."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import DecimalType

from stockaudit.functions.widths import width_overflow_conditions
from stockaudit.operators.joins import filter_by_keys
from stockaudit.operators.skew import lookup
from stockaudit.schemas import conform_to_schema
from stockaudit.sources.scratch import materialize
from stockaudit.sources.store import Store, Table, Update


class LoadError(Exception):
    """Raised when a load is rejected. ``code`` identifies the cause, in the style of Spark's error conditions."""

    def __init__(self, code: str, text: str) -> None:
        super().__init__(text)
        self.code = code


def create_table(
    store: Store, table: Table, first_rows: Callable[[], DataFrame] | None = None
) -> None:
    """Create the table if it does not exist, optionally seeded with ``first_rows`` (without width validation).

    Raises an error if the table already exists with different columns or widths.
    """
    if not store.has(table):
        with store.update() as update:
            update.create(table)
            if first_rows:
                update.append(table, first_rows())


def truncate_table(store: Store, table: Table) -> None:
    """Remove all rows and keep the schema."""
    with store.update() as update:
        update.truncate(table)


def read_table(
    store: Store, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the table, optionally selecting only ``columns``."""
    df = store.read(table)
    return df.select(*columns) if columns else df


def append_rows(store: Store, table: Table, df: DataFrame) -> int:
    """Append all rows atomically, matching columns by position, and return the row count."""
    with store.update() as update:
        _, row_count = append_checked(update, table, df)
    return row_count


def append_checked(
    update: Update, table: Table, df: DataFrame
) -> tuple[DataFrame, int]:
    """Append rows within an update, matching columns by position, and return the stored rows and their count.

    Rows are counted and validated against the declared widths during the write, so the source is
    read once. A value that is too wide raises :class:`LoadError`, which rolls back the update.
    """
    if len(df.columns) != len(table.schema):
        raise LoadError(
            "COLUMN_COUNT",
            f"{table.name} has {len(table.schema)} columns, not {len(df.columns)}",
        )
    observation = Observation()
    observed = df.toDF(*table.schema.names).observe(
        observation, F.count("*").alias("_rows"), *width_violation_counts(table)
    )
    # Materialize before sorting: the sort samples its input first, which would count every row twice.
    stored = update.append(
        table,
        cast_decimals(materialize(observed) if table.sorted_by else observed, table),
    )
    metrics = dict(observation.get)
    row_count = metrics.pop("_rows")
    if error := build_width_error(metrics):
        raise error
    return stored, row_count


def replace_rows_by_key(
    update: Update, table: Table, keys: DataFrame, new_rows: DataFrame
) -> None:
    """Replace the table rows that match the materialized ``keys`` with ``new_rows`` within an update.

    Only files that contain a matching row are rewritten, which are few if the table is sorted by the keys.
    """
    affected_file_rows = update.take_files(table, lambda df: filter_by_keys(df, keys))
    unmatched_rows = lookup(affected_file_rows, keys, keys.columns, "left_anti")
    update.append(
        table,
        unmatched_rows.unionByName(
            conform_to_schema(new_rows, table.schema, table.name)
        ),
    )


def width_violation_counts(table: Table) -> list[Column]:
    """Return one aggregate per column with a declared width, counting the values that exceed it."""
    return [
        count_if(condition).alias(name)
        for name, condition in width_overflow_conditions(table.schema).items()
    ]


def build_width_error(counts: Mapping[str, int]) -> LoadError | None:
    """Build an error from the results of :func:`width_violation_counts`, or return None if all are zero."""
    violations = [f"{count} in {name}" for name, count in counts.items() if count]
    return (
        LoadError("VALUE_TOO_WIDE", f"values do not fit, {', '.join(violations)}")
        if violations
        else None
    )


def cast_decimals(df: DataFrame, table: Table) -> DataFrame:
    """Cast to the table's decimal types. Values that overflow become null instead of failing the task."""
    decimal_fields = [
        field for field in table.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in decimal_fields
        }
    )

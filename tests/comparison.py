"""Helpers for comparing query results with their DuckDB reference SQL."""

import importlib.util
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

from stockaudit.cli import all_queries


def get_reference_sql(query):
    """Return the query's SQL constant from its sibling ``_sql`` module, or ``None`` if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


def run_sql(data_dir, statement):
    """Run a SQL statement on the input tables in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _normalize_table(table):
    """Sort the table, make timestamps timezone-naive and round floats to remove floating-point noise."""
    columns = []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            column = pc.round(column, 9)
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        columns.append(column)
    return pa.table(columns, names=table.column_names).sort_by(
        [(name, "ascending") for name in table.column_names]
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert list(actual.schema) == list(expected.schema), set(actual.schema) ^ set(
        expected.schema
    )
    if not actual.equals(expected):
        actual_counts, expected_counts = (
            Counter(tuple(row.values()) for row in table.to_pylist())
            for table in (actual, expected)
        )
        extra_rows = list(actual_counts - expected_counts)
        missing_rows = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{len(extra_rows)} surplus: {extra_rows[:2]}; {len(missing_rows)} lacking: {missing_rows[:2]}"
        )


def assert_query_matches_sql(spark, data_dir, query_name, **options):
    """Assert that the named query returns the same result as its reference SQL."""
    query = QUERIES[query_name]
    assert_same_table(
        query(spark, str(data_dir), **options).toArrow(),
        run_sql(data_dir, get_reference_sql(query)),
    )

"""Tests for reading stored results using only the store path and table name."""

import sys
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from stockaudit import Table, guarded_load, read_result
from stockaudit.jobs.results import MERGED_TABLES
from stockaudit.queries import stock_jobs
from tests.builders import write_input_files, make_posting, make_stock_row, values


def test_reads_target_and_load_log_without_table_definition_or_writes(spark, store):
    plants_table = Table("plants", StructType.fromDDL("plant VARCHAR(1)"))
    for row_count in (2, 11):
        guarded_load(store, plants_table, spark.range(row_count))
    files_before = sorted(Path(store.folder).rglob("*"))
    reader_session = spark.newSession()
    assert values(read_result(reader_session, store.folder, "plants"), "*") == [
        ("0",),
        ("1",),
    ]
    assert values(read_result(reader_session, store.folder, "load_log"), "outcome") == [
        ("failed",),
        ("loaded",),
    ]
    assert sorted(Path(store.folder).rglob("*")) == files_before


def test_merged_table_returns_current_rows(spark, tmp_path, store):
    data_dir = write_input_files(
        tmp_path,
        batch_stock=[make_stock_row(qty_01=1)],
        stock_postings=[make_posting(1, qty_01=2)],
    )
    stock_jobs.stock_balance_merge(spark, data_dir, store.folder)
    assert values(
        read_result(spark, store.folder, "stock_balances"), "qty_01", "postings"
    ) == [(3, 1)]


def test_all_builtin_merged_tables_are_registered():
    modules = [
        module for name, module in sys.modules.items() if name.startswith("stockaudit.")
    ]
    tables = [
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Table)
    ]
    assert {table.name for table in tables if table.merge} == {
        table.name for table in MERGED_TABLES
    }


def test_raises_on_empty_store_unknown_table_or_unregistered_merge(spark, store):
    with pytest.raises(LookupError, match="none"):
        read_result(spark, store.folder, "load_log")
    guarded_load(
        store,
        Table("own", StructType.fromDDL("id LONG"), ["id"], lambda df: df),
        spark.range(1),
    )
    for name, expected_error in (
        ("other", "it has: own, load_log"),
        ("own", "corrections"),
    ):
        with pytest.raises(LookupError, match=expected_error):
            read_result(spark, store.folder, name)

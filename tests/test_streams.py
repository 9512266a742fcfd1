"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from stockaudit.jobs.guard import load_log
from stockaudit.jobs.orders import NEW_ORDERS, QUARANTINE
from stockaudit.queries import streams
from stockaudit.schemas import MissingColumnsError
from stockaudit.sources.inputs import InputTables
from stockaudit.streaming.orders import stream_order_load
from tests.builders import (
    SINGLE_CATEGORY_ALLOW_LIST,
    DEFAULT_CATALOG,
    make_arrow_table,
    change,
    write_input_files,
    make_posting,
    make_stock_row,
    values,
)
from tests.comparison import QUERIES, assert_query_matches_sql
from tests.odd_tables import generate_edge_case_tables

STREAMED_TABLES = ("stock_postings", "order_changes")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_reference_sql_with_out_of_order_data_and_restarts(
    spark, tmp_path, store, stop_at_publish, name
):
    tables = generate_edge_case_tables(seed=3)
    shuffled_tables = {
        table: random.Random(0).sample(rows := tables.pop(table), len(rows))
        for table in STREAMED_TABLES
    }
    data_dir = write_input_files(
        write_input_files(tmp_path, **tables), rule_catalog=DEFAULT_CATALOG
    )
    options = {"store_dir": store.folder, "files_per_batch": 1}

    def write_batch(batch_index):
        write_input_files(
            data_dir,
            **{table: rows[batch_index::3] for table, rows in shuffled_tables.items()},
        )

    write_batch(0)
    QUERIES[name](spark, data_dir, **options)

    # Fail the second micro-batch twice: before it is published, then after publishing but before Spark commits it.
    write_batch(1)
    for after_publish in (False, True):
        stop_at_publish(1, after_publish)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            QUERIES[name](spark, data_dir, **options)

    write_batch(2)
    assert_query_matches_sql(spark, data_dir, name, **options)


def test_report_retracts_finding_resolved_by_posting(spark, tmp_path, store):
    data_dir = write_input_files(
        tmp_path,
        batch_stock=[make_stock_row()],
        allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
        rule_catalog=DEFAULT_CATALOG,
        stock_postings=[
            make_posting(1, deletion_flag="X", qty_01=2),
            make_posting(2, batch_id="L2A1", material_type="TRAD"),
        ],
    )
    assert values(
        streams.stream_audit_report(spark, data_dir, store.folder), "rule_label"
    ) == [("rule 4",)]
    write_input_files(
        data_dir, stock_postings=[make_posting(3, deletion_flag="X", qty_01=-2)]
    )
    assert streams.stream_audit_report(spark, data_dir, store.folder).isEmpty()
    with pytest.raises(ValueError, match="TRAD"):
        streams.stream_audit_report(spark, data_dir, store.folder, material_type="TRAD")


def test_alerts_follow_posting_order_not_arrival_order(spark, tmp_path, store):
    write_input_files(tmp_path, batch_stock=[make_stock_row(deletion_flag="X")])
    for day, expected_alerts in (
        (9, []),
        (5, [(9, "L9A1")]),
        (1, [(5, "L5A1")]),
        (7, [(5, "L5A1")]),
    ):
        data_dir = write_input_files(
            tmp_path, stock_postings=[make_posting(day, day, batch_id=f"L{day}A1")]
        )
        alerts_df = streams.stream_multiple_batch_alerts(spark, data_dir, store.folder)
        assert values(alerts_df, "posting_id", "batch_id") == expected_alerts


def test_streaming_load_quarantines_invalid_rows_and_logs_each_append(
    spark, tmp_path, store
):
    data_dir = write_input_files(
        tmp_path,
        order_changes=[change(1), change(2), change(3, order_id="01234567890")],
    )
    write_input_files(
        data_dir,
        order_changes=[
            change(1),
            change(3, order_id="01234567890"),
            change(4),
            change(5, "U"),
        ],
    )
    query = stream_order_load(
        store, InputTables(spark, data_dir).stream("order_changes", 1), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(store.read(NEW_ORDERS), "change_id") == [(1,), (2,), (4,)]
    assert values(store.read(QUARANTINE), "change_id", "faults") == [(3, "order_id")]
    assert values(load_log(store), "out_message") == [
        ("1 Rows affected",),
        ("2 Rows affected",),
    ]


def test_stream_missing_required_column_is_rejected(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path,
        stock_postings=make_arrow_table(
            "stock_postings", [make_posting(1)]
        ).drop_columns("qty_13"),
    )
    with pytest.raises(MissingColumnsError, match="qty_13"):
        streams.stream_stock_balances(spark, data_dir)

"""Tests for input tables that span multiple files, use partition directories, or change between runs."""

import pyarrow.dataset as ds
import pytest
from pyspark.errors import StreamingQueryException

from stockaudit.queries import audit
from stockaudit.schemas import MissingColumnsError
from stockaudit.sources.inputs import InputTables
from stockaudit.streaming.postings import POSTING_SUMS, stream_stock_balances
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
from tests.comparison import (
    QUERIES,
    assert_query_matches_sql,
    assert_same_table,
    run_sql,
    get_reference_sql,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
SMALL_TABLES = {
    "allowed_categories": SINGLE_CATEGORY_ALLOW_LIST,
    "rule_catalog": DEFAULT_CATALOG,
    "batch_stock": [make_stock_row(), make_stock_row(batch_id="1", sales_org="0100")],
    "stock_postings": [
        make_posting(1, batch_id="L2A1"),
        make_posting(2, sales_org="0100"),
        make_posting(3, material_type=None),
    ],
    "order_changes": [
        change(1),
        change(2, "U", week=1, sales_org="0100"),
        change(3, order_id="2", sales_org=None),
    ],
}
PARTITION_COLUMNS = {
    "batch_stock": ["sales_org"],
    "stock_postings": ["material_type", "sales_org"],
    "order_changes": ["delivered_on", "sales_org"],
}


def test_report_rejects_stock_when_one_file_is_missing_bucket_column(spark, tmp_path):
    write_input_files(tmp_path, **SMALL_TABLES)
    write_input_files(
        tmp_path,
        batch_stock=make_arrow_table(
            "batch_stock", [make_stock_row(batch_id="2")]
        ).drop_columns("qty_07"),
    )
    with pytest.raises(MissingColumnsError, match="qty_07 in .*part-001"):
        audit.audit_report(
            spark, write_input_files(tmp_path, batch_stock=[make_stock_row()])
        )


@pytest.mark.parametrize(
    "column", ["change_id", "delivered_on", "changed_at", "order_id", "net_value"]
)
def test_read_distinguishes_missing_column_from_all_null_column(
    spark, tmp_path, column
):
    inputs = InputTables(spark, write_input_files(tmp_path, order_changes=[change(1)]))
    write_input_files(tmp_path, order_changes=[change(2) | {column: None}])
    assert inputs.read("order_changes").count() == 2
    write_input_files(
        tmp_path,
        order_changes=make_arrow_table("order_changes", [change(3)]).drop_columns(
            column
        ),
    )
    with pytest.raises(MissingColumnsError, match=column):
        inputs.read("order_changes")


def test_stream_fails_on_new_file_with_missing_column(spark, tmp_path, store):
    postings_stream = InputTables(
        spark, write_input_files(tmp_path, stock_postings=[make_posting(1)])
    ).stream("stock_postings")
    stream_stock_balances(store, postings_stream).awaitTermination()
    write_input_files(
        tmp_path,
        stock_postings=make_arrow_table(
            "stock_postings", [make_posting(2)]
        ).drop_columns("qty_07"),
    )
    with pytest.raises(StreamingQueryException, match="lacks required columns: qty_07"):
        stream_stock_balances(store, postings_stream).awaitTermination()
    assert values(store.read(POSTING_SUMS), "postings") == [(1,)]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_returns_same_rows_for_hive_partitioned_input(spark, tmp_path, name):
    flat_dir = write_input_files(tmp_path / "flat", **SMALL_TABLES)
    partitioned_dir = tmp_path / "partitioned"
    for table_name, rows in SMALL_TABLES.items():
        partition_options = {
            "partitioning": PARTITION_COLUMNS.get(table_name),
            "partitioning_flavor": "hive",
        }
        ds.write_dataset(
            make_arrow_table(table_name, rows),
            partitioned_dir / f"{table_name}.parquet",
            format="parquet",
            **partition_options,
        )
    assert_same_table(
        QUERIES[name](spark, str(partitioned_dir)).toArrow(),
        run_sql(flat_dir, get_reference_sql(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "name", ["audit_report_refresh", "findings_history", "stock_balance_merge"]
)
def test_stored_result_is_rebuilt_when_opening_stock_changes(
    spark, tmp_path, store, name
):
    QUERIES[name](spark, write_input_files(tmp_path, **SMALL_TABLES), store.folder)
    write_input_files(
        tmp_path, batch_stock=[make_stock_row(material_id="M2", batch_id="2")]
    )
    assert_query_matches_sql(spark, tmp_path, name, store_dir=store.folder)


def test_alerts_reject_changed_opening_stock(spark, tmp_path, store):
    alerts_query = QUERIES["stream_multiple_batch_alerts"]
    alerts_query(spark, write_input_files(tmp_path, **SMALL_TABLES), store.folder)
    with pytest.raises(ValueError, match="stock_version"):
        alerts_query(
            spark,
            write_input_files(tmp_path, batch_stock=[make_stock_row()]),
            store.folder,
        )

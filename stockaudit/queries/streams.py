"""Streaming job entry points. Each processes new input files, stops, and returns its output table.

``files_per_batch`` sets the maximum number of files per micro-batch. To run a stream continuously,
call the functions in :mod:`stockaudit.streaming` with a trigger interval instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockaudit.jobs.orders import LATEST_CHANGES, NEW_ORDERS
from stockaudit.jobs.reports import CURRENT_REPORT
from stockaudit.plans.orders import DELETE
from stockaudit.schemas import ORDER_COLUMNS, TARGET_AMOUNT
from stockaudit.sources.inputs import InputTables, scan_scoped
from stockaudit.sources.store import Store
from stockaudit.streaming import alerts, orders, postings


def stream_audit_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    material_type: str | None = "MADE",
    sales_org: str | None = "1000",
) -> DataFrame:
    """Incrementally update one scope's audit report from streamed postings, retracting resolved findings."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    store.pin(material_type=material_type, sales_org=sales_org)
    postings_stream = scan_scoped(
        inputs.stream("stock_postings", files_per_batch), material_type, sales_org
    )
    stock_df = scan_scoped(inputs.stock, material_type, sales_org)
    query = postings.stream_audit_report(
        store,
        postings_stream,
        stock_df,
        inputs.stock_version,
        inputs.allowed,
        inputs.catalog,
    )
    query.awaitTermination()
    return store.read(CURRENT_REPORT)


def stream_stock_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals of deduplicated postings per batch row, including all late-arriving postings."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    postings.stream_stock_balances(
        store, inputs.stream("stock_postings", files_per_batch)
    ).awaitTermination()
    return store.read(postings.POSTING_SUMS)


def stream_posting_checks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the audit's row-level checks to streamed postings and count violations per day and sales organisation."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    postings_stream = inputs.stream("stock_postings", files_per_batch)
    postings.stream_posting_checks(
        store, postings_stream, inputs.allowed
    ).awaitTermination()
    return store.read(postings.DAILY_CHECKS)


def stream_multiple_batch_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit a single alert when a posting adds a second usable batch to a slot."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    postings_stream = inputs.stream("stock_postings", files_per_batch)
    alerts.stream_multiple_batch_alerts(
        store, postings_stream, inputs.stock, inputs.stock_version
    ).awaitTermination()
    return store.read(alerts.ALERTS)


def stream_order_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new order to the target exactly once and quarantine those that violate the target schema."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    orders.stream_order_load(
        store, inputs.stream("order_changes", files_per_batch)
    ).awaitTermination()
    return store.read(NEW_ORDERS).select(*ORDER_COLUMNS)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest state of each changed order, handling changes that arrive out of order."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    orders.stream_order_upsert(
        store, inputs.stream("order_changes", files_per_batch)
    ).awaitTermination()
    return store.read(LATEST_CHANGES).select(
        "order_id",
        "change_id",
        "created_on",
        "sales_org",
        col("net_value").cast(TARGET_AMOUNT),
        (col("change_kind") == DELETE).alias("is_deleted"),
    )

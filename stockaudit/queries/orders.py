"""Load jobs and reconciliation checks for the order extract.

The target is a table in the store. Each load passes its status row to the ``on_status`` callback, which
prints it by default, and records it in the store's log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockaudit.jobs import deliveries, order_history, orders
from stockaudit.jobs.guard import StatusHandler, print_status
from stockaudit.jobs.results import read_result
from stockaudit.plans.orders import compute_control_totals, reconcile
from stockaudit.sources.inputs import InputTables
from stockaudit.sources.store import Store


def order_extract_trial_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    limit: int = 10,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Create and truncate the extract, load ``limit`` arbitrary order headers and report the row count."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    status = orders.reload_headers(store, lambda: inputs.headers, limit)
    on_status(status)
    return status.stamp(store.read(orders.EXTRACT), "out_message")


def order_extract_full_reload(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Truncate the extract and reload it from all order headers."""
    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir)
    status = orders.reload_headers(store, lambda: inputs.headers)
    on_status(status)
    return status.stamp(store.read(orders.EXTRACT), "out_message")


def order_extract_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Append all order headers to the extract; ``rows_affected`` counts only the rows from this load."""
    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir)
    status = orders.append_headers(store, lambda: inputs.headers)
    on_status(status)
    return status.stamp(store.read(orders.EXTRACT), "rows_affected", "out_message")


def order_extract_rollback(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Simulate a failed load: a post-write check divides by zero, which triggers a rollback."""

    def divide_by_zero(written_df: DataFrame) -> bool:
        return written_df.selectExpr("count(*) / 0 >= 0").first()[0]

    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir)
    status = orders.append_headers(
        store, lambda: inputs.headers, checks=[divide_by_zero]
    )
    on_status(status)
    return status.stamp(
        store.read(orders.EXTRACT), "outcome", "rows_affected", "out_message"
    )


def order_extract_catch_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Append only the orders missing from the extract, so that the load is idempotent.

    On a rerun the status reports 0 rows, but the result still contains the row count appended by the first run.
    """
    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir)
    on_status(orders.append_missing_headers(store, lambda: inputs.headers))
    return store.read(orders.EXTRACT).withColumn(
        "rows_affected", lit(orders.caught_up_rows(store)).cast("long")
    )


def order_extract_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the extract, applying the latest change for each order."""
    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir, orders.SORTED_EXTRACT)
    orders.merge_changes(store, inputs.changes)
    return store.read(orders.EXTRACT)


def order_extract_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the changes into an SCD Type 2 order history; late-arriving changes correct the existing history."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    order_history.init_order_history(store, inputs.extract)
    order_history.load_changes(store, inputs.changes)
    return store.read(order_history.ORDER_HISTORY)


def order_delivery_loads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each delivery of new orders atomically and return the log of load outcomes."""
    inputs = InputTables(spark, data_dir)
    store = orders.init_extract_store(inputs, store_dir)
    deliveries.load_deliveries(store, inputs.changes)
    return deliveries.delivery_log(store)


def read_stored_result(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the deliveries, then read the target table by store path and name only, as the reporting layer does."""
    store_path = Store(spark, store_dir).folder
    order_delivery_loads(spark, data_dir, store_path)
    return read_result(spark, store_path, "order_extract")


def order_quarantine_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on_status: StatusHandler = print_status,
) -> DataFrame:
    """Load the new orders that fit the target schema and quarantine the rest, listing the overflowing columns."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, store_dir)
    on_status(orders.load_with_quarantine(store, lambda: inputs.changes))
    loaded_df = store.read(orders.NEW_ORDERS).withColumns(
        {"faults": lit(""), "destination": lit("target")}
    )
    return loaded_df.unionByName(
        store.read(orders.QUARANTINE).withColumn("destination", lit("quarantine"))
    )


def order_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract with its source, returning missing rows, extra rows and rows whose counts differ."""
    inputs = InputTables(spark, data_dir)
    return reconcile(inputs.headers, inputs.extract)


def order_extract_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts between the source and the extract per sales organisation and month."""
    inputs = InputTables(spark, data_dir)
    return compute_control_totals(inputs.headers, inputs.extract)

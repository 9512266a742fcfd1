"""Streaming jobs for order changes."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockaudit.jobs.guard import LoadStatus
from stockaudit.jobs.orders import (
    LATEST_CHANGES,
    NEW_ORDERS,
    QUARANTINE,
    UNUSABLE_CHANGES,
    record_changes,
    route_new_orders,
)
from stockaudit.jobs.tables import create_table
from stockaudit.sources.store import Store, Update
from stockaudit.streaming.sink import start_store_stream


def stream_order_load(
    store: Store, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each new order exactly once to ``NEW_ORDERS`` or ``QUARANTINE``, and log each append's row count.

    Errors are not converted to a load status here. They fail the query, and the micro-batch is retried on restart.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        update.log = asdict(LoadStatus.loaded(route_new_orders(update, batch_df)))

    for table in (NEW_ORDERS, QUARANTINE):
        create_table(store, table)
    return start_store_stream(store, changes, process_batch, every)


def stream_order_upsert(
    store: Store, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest usable change into ``LATEST_CHANGES``; route unusable ones to ``UNUSABLE_CHANGES``.

    Selecting the latest change is idempotent and independent of arrival order, so no journal is needed.
    """
    for table in (LATEST_CHANGES, UNUSABLE_CHANGES):
        create_table(store, table)
    return start_store_stream(store, changes, record_changes, every)

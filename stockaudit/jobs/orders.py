"""Load jobs for the order extract. Each operates on the state that earlier loads left in the store."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stockaudit.functions.widths import overflowing_column_names
from stockaudit.jobs.guard import Check, LoadStatus, run_guarded_load, guarded_load
from stockaudit.jobs.journal import filter_new_rows
from stockaudit.jobs.tables import (
    append_checked,
    create_table,
    replace_rows_by_key,
    truncate_table,
)
from stockaudit.operators.joins import exclude_flagged, filter_by_keys
from stockaudit.operators.shaping import limit_rows
from stockaudit.plans.orders import (
    DELETE,
    invalid_change_columns,
    is_new_order,
    latest_changes,
)
from stockaudit.schemas import (
    CHANGE_TYPES,
    LONG,
    ORDER_COLUMNS,
    ORDER_TARGET_SCHEMA,
    ORDER_TYPES,
    TEXT,
    build_schema,
)
from stockaudit.sources.inputs import InputTables
from stockaudit.sources.scratch import materialize
from stockaudit.sources.store import Store, Table, Update

EXTRACT = Table("order_extract", ORDER_TARGET_SCHEMA)
# The same table, written sorted by order id so that a merge rewrites few files.
SORTED_EXTRACT = replace(EXTRACT, sorted_by=["order_id"])
# Target table that stores each order with the id of the change that inserted it.
NEW_ORDERS = Table(
    "new_orders", StructType([*build_schema(change_id=LONG), *ORDER_TARGET_SCHEMA])
)
QUARANTINE = Table(
    "order_quarantine", build_schema(change_id=LONG, **ORDER_TYPES, faults=TEXT)
)
# Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted order.
LATEST_CHANGES = Table(
    "latest_order_changes",
    build_schema(**CHANGE_TYPES),
    key=["order_id"],
    merge=latest_changes,
    sorted_by=["order_id"],
)
UNUSABLE_CHANGES = Table(
    "unusable_order_changes",
    build_schema(**CHANGE_TYPES, faults=TEXT),
    key=["change_id"],
    merge=lambda changes: changes.distinct(),
)

# An input table, opened lazily inside the guarded load so that a missing table is reported like any other error.
Source = Callable[[], DataFrame]


def init_extract_store(
    inputs: InputTables, store_dir: str | None = None, table: Table = EXTRACT
) -> Store:
    """Open a store with an extract table. In a new store, it is seeded from the input table ``order_extract``."""
    store = Store(inputs.spark, store_dir)
    create_table(store, table, lambda: inputs.extract)
    return store


def append_headers(
    store: Store,
    headers: Source,
    limit: int | None = None,
    checks: Iterable[Check] = (),
) -> LoadStatus:
    """Append all order headers, or an arbitrary ``limit`` of them, without deduplicating against the extract."""

    def read_headers() -> DataFrame:
        df = headers().select(*ORDER_COLUMNS)
        return df if limit is None else limit_rows(df, limit)

    create_table(store, EXTRACT)
    return guarded_load(store, EXTRACT, read_headers, checks)


def reload_headers(
    store: Store, headers: Source, limit: int | None = None
) -> LoadStatus:
    """Truncate and reload the extract. The truncation is not rolled back if the load fails."""
    create_table(store, EXTRACT)
    truncate_table(store, EXTRACT)
    return append_headers(store, headers, limit)


def append_missing_headers(store: Store, headers: Source) -> LoadStatus:
    """Append the headers whose order id is not in the extract. Unlike a plain append, this is idempotent.

    The appended row count is committed with the rows, for use by :func:`caught_up_rows`.
    """

    def load(update: Update) -> int:
        headers_with_id = headers().select(*ORDER_COLUMNS).dropna(subset=["order_id"])
        _, row_count = append_checked(
            update,
            EXTRACT,
            exclude_flagged(headers_with_id, store.read(EXTRACT), ["order_id"]),
        )
        if row_count:
            update.progress["caught_up_rows"] = row_count
        return row_count

    create_table(store, EXTRACT)
    return run_guarded_load(store, load)


def caught_up_rows(store: Store) -> int:
    """Return the row count of the last catch-up run that appended any rows. No-op reruns do not change it."""
    return store.progress().get("caught_up_rows", 0)


def load_with_quarantine(store: Store, changes: Source) -> LoadStatus:
    """Run :func:`route_new_orders` as a guarded load."""
    for table in (NEW_ORDERS, QUARANTINE):
        create_table(store, table)
    return run_guarded_load(store, lambda update: route_new_orders(update, changes()))


def route_new_orders(update: Update, changes: DataFrame) -> int:
    """Append each new order once: to ``QUARANTINE`` on overflow, else to ``NEW_ORDERS``. Return the valid row count."""
    incoming_df = changes.filter(is_new_order()).select("change_id", *ORDER_COLUMNS)
    unprocessed_df = filter_new_rows(
        update, [NEW_ORDERS, QUARANTINE], incoming_df, "change_id"
    )
    checked_df = unprocessed_df.withColumn(
        "faults", overflowing_column_names(ORDER_TARGET_SCHEMA)
    )
    update.append(QUARANTINE, checked_df.filter("faults <> ''"))
    return update.append(NEW_ORDERS, checked_df.filter("faults = ''")).count()


def quarantine_unusable_changes(update: Update, changes: DataFrame) -> DataFrame:
    """Within an update, append changes that cannot be merged to ``UNUSABLE_CHANGES`` and return the valid ones."""
    checked_df = changes.withColumn("faults", invalid_change_columns())
    update.append(UNUSABLE_CHANGES, checked_df.filter("faults <> ''").distinct())
    return checked_df.filter("faults = ''").select(*CHANGE_TYPES)


def record_changes(update: Update, changes: DataFrame) -> None:
    """Within an update, record the latest valid change per order and quarantine the invalid changes."""
    update.append(
        LATEST_CHANGES, latest_changes(quarantine_unusable_changes(update, changes))
    )


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Merge inserts, updates and deletes into the extract in one atomic store update.

    The latest change per order takes precedence, including across earlier merges, so deliveries can be
    merged out of order or replayed with the same result. Only files containing an order with a new
    latest change are rewritten.
    """
    with store.update() as update:
        update.create(LATEST_CHANGES)
        incoming_df = materialize(
            latest_changes(quarantine_unusable_changes(update, changes))
        )
        existing_df = filter_by_keys(
            update.read(LATEST_CHANGES.unmerged()), incoming_df.select("order_id")
        )
        new_latest_df = latest_changes(incoming_df.unionByName(existing_df)).join(
            existing_df, "change_id", "left_anti"
        )
        new_latest_df = update.append(LATEST_CHANGES, new_latest_df)
        replace_rows_by_key(
            update,
            SORTED_EXTRACT,
            new_latest_df.select("order_id"),
            new_latest_df.filter(col("change_kind") != DELETE),
        )

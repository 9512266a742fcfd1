"""Order version history (SCD Type 2), which supports point-in-time reads of the extract."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockaudit.jobs.journal import record_new_rows
from stockaudit.jobs.orders import quarantine_unusable_changes
from stockaudit.jobs.tables import create_table, replace_rows_by_key
from stockaudit.operators.joins import filter_by_keys
from stockaudit.plans.orders import build_order_versions
from stockaudit.schemas import (
    CHANGE_TYPES,
    LONG,
    ORDER_TARGET_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from stockaudit.sources.scratch import materialize
from stockaudit.sources.store import Store, Table

VALIDITY_SCHEMA = build_schema(
    change_id=LONG, valid_from=TIMESTAMP, ended_by=LONG, valid_to=TIMESTAMP
)
ORDER_HISTORY = Table(
    "order_history",
    StructType([*ORDER_TARGET_SCHEMA, *VALIDITY_SCHEMA]),
    sorted_by=["order_id"],
)
# A delete does not create a version, so a delete that follows another delete is recorded only in this table.
HISTORY_CHANGES = Table(
    "order_history_changes", build_schema(**CHANGE_TYPES), sorted_by=["order_id"]
)


def init_order_history(store: Store, extract: DataFrame) -> None:
    """Create the history table if it does not exist, seeded with the extract's rows as open versions."""
    create_table(
        store,
        ORDER_HISTORY,
        lambda: extract.withColumns(
            {name: lit(None) for name in VALIDITY_SCHEMA.names}
        ),
    )


def load_changes(store: Store, changes: DataFrame) -> None:
    """Apply unprocessed changes to the history in one atomic store update.

    The versions of each affected order are rebuilt from all of its changes. Late-arriving changes
    therefore correct the history, and deliveries can be loaded out of order or replayed.
    """
    with store.update() as update:
        new_changes = record_new_rows(
            update,
            HISTORY_CHANGES,
            quarantine_unusable_changes(update, changes),
            "change_id",
        )
        affected_order_ids = materialize(new_changes.select("order_id").distinct())
        initial_versions = filter_by_keys(
            update.read(ORDER_HISTORY).filter("change_id IS NULL"), affected_order_ids
        )
        versions = build_order_versions(
            initial_versions,
            filter_by_keys(update.read(HISTORY_CHANGES), affected_order_ids),
        )
        replace_rows_by_key(update, ORDER_HISTORY, affected_order_ids, versions)


def read_extract_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return the extract after all changes up to and including ``as_of``. Null change timestamps count as oldest."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    has_not_ended = col("ended_by").isNull() | (col("valid_to") > as_of)
    return (
        store.read(ORDER_HISTORY)
        .filter(has_started & has_not_ended)
        .drop(*VALIDITY_SCHEMA.names)
    )

"""Read any stored result by name, independently of the job that wrote it."""

from pyspark.sql import DataFrame, SparkSession

from stockaudit.jobs import deliveries, guard, history, orders, reports, stock
from stockaudit.sources.store import Store
from stockaudit.streaming import alerts, postings

# Merge-on-read tables, stored as base rows plus deltas. All others are fully described by the store's metadata.
MERGED_TABLES = (
    alerts.ALERTS,
    alerts.FIRST_IDS,
    history.HISTORY,
    orders.LATEST_CHANGES,
    orders.UNUSABLE_CHANGES,
    postings.DAILY_CHECKS,
    postings.POSTING_SUMS,
    reports.CURRENT_REPORT,
    stock.BALANCES,
)
LOGS = {"load_log": guard.load_log, "delivery_log": deliveries.delivery_log}


def read_result(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read the current rows of a table or log without running or writing anything.

    Raises ``LookupError`` if the store has no result with this name.
    """
    store = Store(spark, store_dir)
    available_names = [*store.table_names(), *LOGS] if store.version() else []
    if name not in available_names:
        raise LookupError(
            f"{store_dir} has no result {name}; it has: {', '.join(available_names) or 'none'}"
        )
    if name in LOGS:
        return LOGS[name](store)
    return store.read(store.declaration(name, MERGED_TABLES))

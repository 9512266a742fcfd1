"""Load each delivery of new orders into the extract atomically and log its outcome."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when
from pyspark.sql.types import DecimalType

from stockaudit.functions.widths import width_overflow_conditions
from stockaudit.jobs.guard import LoadStatus
from stockaudit.jobs.orders import EXTRACT
from stockaudit.jobs.tables import create_table, cast_decimals, build_width_error
from stockaudit.plans.orders import is_new_order
from stockaudit.schemas import DATE, LONG, ORDER_COLUMNS, TEXT, build_schema
from stockaudit.sources.store import Store

DELIVERY_LOG_SCHEMA = build_schema(
    delivered_on=DATE,
    offered_rows=LONG,
    outcome=TEXT,
    rows_affected=LONG,
    target_rows=LONG,
    target_value=DecimalType(33, 2),
    out_message=TEXT,
)


def load_deliveries(store: Store, changes: DataFrame) -> None:
    """Load the new orders of each delivery not yet in the log, in date order.

    One scan validates all deliveries and a second writes the valid ones, however many there are. Each is
    then committed together with its log entry, so a restart neither skips nor repeats a delivery.
    """
    create_table(store, EXTRACT)
    pending_deliveries = _summarize_pending_deliveries(store, changes)
    if not pending_deliveries:
        return
    valid_dates = [
        delivery.delivered_on
        for delivery in pending_deliveries
        if not any(delivery.faults)
    ]
    valid_df = changes.filter(is_new_order() & col("delivered_on").isin(valid_dates))
    partition_dirs = store.write_split(
        cast_decimals(valid_df, EXTRACT).select("delivered_on", *ORDER_COLUMNS),
        "delivered_on",
    )

    target_rows, target_value = (
        store.read(EXTRACT)
        .selectExpr("count(*)", "coalesce(sum(net_value), 0)")
        .first()
    )
    for delivery in pending_deliveries:
        with store.update() as update:
            if error := build_width_error(delivery.faults.asDict()):
                status = LoadStatus.failed(error)
            else:
                status = LoadStatus.loaded(delivery.rows)
                update.add_part(
                    EXTRACT, partition_dirs.get(delivery.delivered_on.isoformat())
                )
                target_rows, target_value = (
                    target_rows + delivery.rows,
                    target_value + delivery.value,
                )
            update.log = {
                "delivered_on": delivery.delivered_on,
                "offered_rows": delivery.rows,
                "target_rows": target_rows,
                "target_value": target_value,
                **asdict(status),
            }


def delivery_log(store: Store) -> DataFrame:
    """Return one status row per delivery, with the extract's resulting row count and total value."""
    return (
        store.log(DELIVERY_LOG_SCHEMA).dropna(subset=["delivered_on"]).drop("version")
    )


def _summarize_pending_deliveries(store: Store, changes: DataFrame) -> list[Row]:
    """Collect ``rows``, ``value`` and per-column ``faults`` for each unlogged delivery (at most one per day)."""
    is_new = is_new_order()
    overflow_counts = [
        count_if(is_new & condition).alias(name)
        for name, condition in width_overflow_conditions(EXTRACT.schema).items()
    ]
    summary_df = changes.groupBy("delivered_on").agg(
        count_if(is_new).alias("rows"),
        coalesce(F.sum(when(is_new, col("net_value"))), lit(0)).alias("value"),
        struct(*overflow_counts).alias("faults"),
    )
    return sorted(
        summary_df.join(delivery_log(store), "delivered_on", "left_anti").collect()
    )

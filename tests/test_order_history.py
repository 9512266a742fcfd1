"""Check that order history does not depend on how changes are batched, ordered or replayed."""

from datetime import timedelta

import pytest

from stockaudit.jobs import order_history
from stockaudit.jobs.orders import UNUSABLE_CHANGES
from stockaudit.queries import orders, orders_sql
from stockaudit.schemas import ORDER_COLUMNS
from stockaudit.sources.inputs import InputTables
from tests.builders import BASE_TIMESTAMP, change, write_input_files, order, values
from tests.comparison import assert_same_table, run_sql


def test_out_of_order_and_replayed_deliveries_produce_same_history(
    spark, mixed_dir, store, stop_at_publish
):
    inputs = InputTables(spark, mixed_dir)
    order_history.init_order_history(store, inputs.extract)
    stop_at_publish(1)
    with pytest.raises(OSError):
        order_history.load_changes(store, inputs.changes)
    assert (
        store.read(order_history.ORDER_HISTORY)
        .filter("coalesce(change_id, ended_by) IS NOT NULL")
        .isEmpty()
    )

    for remainder in (2, 0, 1, 0):
        order_history.load_changes(
            store, inputs.changes.filter(f"pmod(change_id, 3) = {remainder}")
        )
    history_df = store.read(order_history.ORDER_HISTORY)
    assert_same_table(
        history_df.toArrow(), run_sql(mixed_dir, orders_sql.ORDER_EXTRACT_HISTORY)
    )
    current_df = history_df.filter("ended_by IS NULL").select(*ORDER_COLUMNS)
    assert_same_table(
        current_df.toArrow(), run_sql(mixed_dir, orders_sql.ORDER_EXTRACT_UPSERT)
    )


def test_read_extract_as_of_returns_point_in_time_snapshots(spark, tmp_path, store):
    changes = [
        change(3, "U", 2, net_value=2),
        change(2, "D", 4),
        change(1, "I", 6, net_value=6),
        change(4, "?", 7),
    ]
    orders.order_extract_history(
        spark,
        write_input_files(tmp_path, order_extract=[order()], order_changes=changes),
        store.folder,
    )
    snapshots = [
        order_history.read_extract_as_of(store, BASE_TIMESTAMP + timedelta(day))
        for day in (1, 2, 5, 9)
    ]
    assert [values(snapshot, "net_value") for snapshot in snapshots] == [
        [(1,)],
        [(2,)],
        [],
        [(6,)],
    ]
    assert values(store.read(UNUSABLE_CHANGES), "change_id") == [(4,)]

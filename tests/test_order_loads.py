"""Tests for guarded loads: status reporting, rollback on failure and rerun behavior."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, input_file_name
from pyspark.sql.types import StructType

from stockaudit import LoadStatus, Table, guarded_load
from stockaudit.jobs import orders as jobs
from stockaudit.jobs.deliveries import delivery_log
from stockaudit.jobs.guard import load_log
from stockaudit.jobs.tables import LoadError, append_rows
from stockaudit.queries import orders, orders_sql
from stockaudit.schemas import ORDER_COLUMNS
from stockaudit.sources.inputs import InputTables
from tests.builders import change, write_input_files, make_dataframe, order, values
from tests.comparison import assert_query_matches_sql, assert_same_table, run_sql


def headers(spark, *rows):
    return make_dataframe(spark, "order_headers", list(rows))


def test_trial_load_copies_ten_source_rows_and_can_be_rerun(spark, mixed_dir, store):
    for _ in range(2):
        loaded_df = orders.order_extract_trial_load(spark, mixed_dir, store.folder)
    assert values(loaded_df, "out_message") == [("10 Rows affected",)] * 10
    assert Counter(values(loaded_df, *ORDER_COLUMNS)) <= Counter(
        values(InputTables(spark, mixed_dir).headers, "*")
    )


@pytest.mark.parametrize("count", [0, 3])
def test_trial_load_of_small_source_loads_all_rows_and_logs_one_status(
    spark, tmp_path, store, count
):
    loaded_df = orders.order_extract_trial_load(
        spark,
        write_input_files(tmp_path, order_headers=[order()] * count),
        store.folder,
    )
    assert loaded_df.count() == count
    assert values(load_log(store).drop("version"), "*") == [
        ("loaded", count, f"{count} Rows affected")
    ]


def test_load_matches_columns_by_position_and_counts_only_appended_rows(spark, store):
    df = headers(spark, order("A"), order(None, None)).toDF("a", "b", "c", "d")
    statuses = [
        guarded_load(store, jobs.EXTRACT, source) for source in (df, df, df.limit(0))
    ]
    assert statuses == [
        LoadStatus("loaded", count, f"{count} Rows affected") for count in (2, 2, 0)
    ]
    assert values(store.read(jobs.EXTRACT), "order_id") == [
        ("A",),
        ("A",),
        (None,),
        (None,),
    ]


def test_load_into_sorted_table_counts_each_row_once(spark, store):
    assert guarded_load(
        store, jobs.SORTED_EXTRACT, headers(spark, order("B"), order("A"))
    ) == LoadStatus.loaded(2)


FAILURE_CASES = {
    "long id": (
        lambda spark: headers(spark, order(), order("01234567890")),
        [],
        "VALUE_TOO_WIDE",
    ),
    "trailing space": (
        lambda spark: headers(spark, order(sales_org="1000 ")),
        [],
        "VALUE_TOO_WIDE",
    ),
    "large amount": (
        lambda spark: headers(spark, order(), order(net_value=10**11)),
        [],
        "VALUE_TOO_WIDE",
    ),
    "too few columns": (
        lambda spark: headers(spark, order()).drop("sales_org"),
        [],
        "COLUMN_COUNT",
    ),
    "missing source": (
        lambda spark: spark.table("no_such_table"),
        [],
        "TABLE_OR_VIEW_NOT_FOUND",
    ),
    "failing task": (
        lambda spark: spark.range(0, 100, numPartitions=4).selectExpr(
            "'a'", "'b'", "'c'", "100 DIV (id - 99)"
        ),
        [],
        "DIVIDE_BY_ZERO",
    ),
    "raising check": (
        lambda spark: headers(spark, order()),
        [lambda written_df: written_df.select(F.count("*") / 0).first()],
        "DIVIDE_BY_ZERO",
    ),
    "refusing check": (
        lambda spark: headers(spark, order()),
        [lambda written_df: written_df.isEmpty()],
        "CHECK_FAILED",
    ),
}


@pytest.mark.parametrize("failure", FAILURE_CASES)
def test_failed_load_rolls_back_and_returns_failed_status(spark, store, failure):
    make_source, checks, error_code = FAILURE_CASES[failure]
    guarded_load(store, jobs.EXTRACT, headers(spark, order("before")))

    status = guarded_load(store, jobs.EXTRACT, lambda: make_source(spark), checks)
    assert (status.outcome, status.rows_affected) == ("failed", 0)
    assert (
        status.out_message.startswith(f"{error_code}: ")
        and len(status.out_message) <= 100
    )
    assert len({path.parent for path in Path(store.folder).rglob("*.parquet")}) == 1

    guarded_load(store, jobs.EXTRACT, headers(spark, order("later")))
    assert values(store.read(jobs.EXTRACT), "order_id") == [("before",), ("later",)]
    assert values(load_log(store), "version", "outcome") == [
        (1, "loaded"),
        (2, "failed"),
        (3, "loaded"),
    ]


def test_retried_task_loads_and_counts_rows_exactly_once(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    table = Table("numbers", StructType.fromDDL("number VARCHAR(2)"))
    assert guarded_load(store, table, df) == LoadStatus.loaded(100)
    assert sorted(int(row.number) for row in store.read(table).collect()) == list(
        range(100)
    )


def test_unguarded_append_raises_on_oversized_value(spark, store):
    with pytest.raises(LoadError, match="1 in order_id"):
        append_rows(store, jobs.EXTRACT, headers(spark, order("01234567890")))


def test_rollback_leaves_extract_unchanged(spark, mixed_dir):
    result = orders.order_extract_rollback(spark, mixed_dir).toArrow()
    assert_same_table(
        result.drop_columns("out_message"),
        run_sql(mixed_dir, orders_sql.EXTRACT_AFTER_ROLLBACK),
    )
    (message,) = result["out_message"].unique().to_pylist()
    assert message.startswith("DIVIDE_BY_ZERO: ") and len(message) == 100


def test_oversized_value_fails_entire_load_without_rolling_back_truncate(
    spark, tmp_path
):
    data_dir = write_input_files(
        tmp_path,
        order_headers=[order("new"), order("01234567890")],
        order_extract=[order("old")],
    )
    assert orders.order_extract_full_reload(spark, data_dir).isEmpty()
    assert values(
        orders.order_extract_catch_up(spark, data_dir), "order_id", "rows_affected"
    ) == [("old", 0)]
    assert_query_matches_sql(spark, data_dir, "order_extract_append")


@pytest.mark.parametrize(
    "is_published", [False, True], ids=["before the publish", "after the publish"]
)
def test_catch_up_recovers_from_crash_and_keeps_original_row_count(
    spark, mixed_dir, store, stop_at_publish, is_published
):
    stop_at_publish(2, is_published)
    with pytest.raises(OSError):
        orders.order_extract_catch_up(spark, mixed_dir, store.folder)
    statuses = []
    for _ in range(2):
        options = {"store_dir": store.folder, "on_status": statuses.append}
        assert_query_matches_sql(spark, mixed_dir, "order_extract_catch_up", **options)
    assert [status.rows_affected > 0 for status in statuses] == [
        not is_published,
        False,
    ]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a publish", "after a publish"]
)
def test_delivery_loads_resume_after_crash(
    spark, mixed_dir, store, stop_at_publish, after
):
    stop_at_publish(6, after)
    with pytest.raises(OSError):
        orders.order_delivery_loads(spark, mixed_dir, store.folder)
    for _ in range(2):
        assert_query_matches_sql(
            spark, mixed_dir, "order_delivery_loads", store_dir=store.folder
        )
    latest_delivery = delivery_log(store).orderBy(desc("delivered_on")).first()
    stored_totals = (
        store.read(jobs.EXTRACT).agg(F.count("*"), F.sum("net_value")).first()
    )
    assert tuple(stored_totals) == (
        latest_delivery.target_rows,
        latest_delivery.target_value,
    )


def test_quarantine_load_reports_row_count_and_deduplicates_changes(
    spark, tmp_path, store
):
    data_dir = write_input_files(
        tmp_path,
        order_changes=[change(1), change(1), change(2), change(3, sales_org="10000")],
    )
    for _ in range(2):
        result = orders.order_quarantine_load(spark, data_dir, store.folder)
    assert values(result, "change_id", "faults") == [(1, ""), (2, ""), (3, "sales_org")]
    assert [
        row.rows_affected for row in load_log(store).orderBy("version").collect()
    ] == [2, 0]


def test_quarantine_load_distinguishes_failure_from_empty_source(spark, tmp_path):
    data_dir = write_input_files(tmp_path, order_changes=[])
    statuses = []
    assert orders.order_quarantine_load(
        spark, data_dir, on_status=statuses.append
    ).isEmpty()
    # The file is corrupted on purpose.
    (tmp_path / "order_changes.parquet" / "part-001.parquet").write_text("not Parquet")
    assert orders.order_quarantine_load(
        spark, data_dir, on_status=statuses.append
    ).isEmpty()
    assert [(status.outcome, status.rows_affected) for status in statuses] == [
        ("loaded", 0),
        ("failed", 0),
    ]


def test_merge_does_not_rewrite_unaffected_files(spark, tmp_path, store, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = write_input_files(
        tmp_path, order_extract=[order(f"{number:010d}") for number in range(800)]
    )
    jobs.init_extract_store(
        InputTables(spark, data_dir), store.folder, jobs.SORTED_EXTRACT
    )
    file_layouts = []
    for changes in ([], [change(1, "U", net_value=9)], [change(1, "U", net_value=9)]):
        jobs.merge_changes(store, make_dataframe(spark, "order_changes", changes))
        file_layouts.append(
            set(values(store.read(jobs.EXTRACT), "order_id", input_file_name()))
        )
    assert (
        0 < len(file_layouts[1] - file_layouts[0]) < 150
        and file_layouts[2] == file_layouts[1]
    )


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path, store
):
    initial_dir = write_input_files(
        tmp_path / "first",
        order_extract=[
            order("kept"),
            order("kept"),
            order("updated"),
            order("updated"),
            order("deleted"),
        ],
        order_changes=[
            change(1, "U", 5, order_id="updated", net_value=5),
            change(2, "D", 5, order_id="deleted"),
        ],
    )
    late_changes = [
        change(3, "U", 4, order_id="updated", net_value=4),
        change(4, "I", None, order_id="deleted"),
        change(5, "u", 9, order_id=None),
    ]
    orders.order_extract_upsert(spark, initial_dir, store.folder)
    for _ in range(2):
        jobs.merge_changes(store, make_dataframe(spark, "order_changes", late_changes))
    assert values(store.read(jobs.EXTRACT), "order_id", "net_value") == [
        ("kept", 1),
        ("kept", 1),
        ("updated", 5),
    ]
    assert values(store.read(jobs.UNUSABLE_CHANGES), "change_id", "faults") == [
        (5, "change_kind,order_id")
    ]


def test_interrupted_merge_leaves_extract_unchanged(
    spark, mixed_dir, store, stop_at_publish
):
    stop_at_publish(2)
    with pytest.raises(OSError):
        orders.order_extract_upsert(spark, mixed_dir, store.folder)
    assert_same_table(
        store.read(jobs.EXTRACT).toArrow(), run_sql(mixed_dir, "FROM order_extract")
    )

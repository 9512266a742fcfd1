"""Tests for the batch ID repair, checked against a row-by-row reference implementation of its two steps."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stockaudit import LoadStatus
from stockaudit.jobs import repair
from stockaudit.queries.analysis_sql import SLOT_SURVIVORS
from stockaudit.queries.audit_sql import ATTRIBUTE_COLUMNS_SQL, BUCKET_SUMS, SUM_STOCK
from stockaudit.queries.stock_jobs import batch_id_repair
from stockaudit.schemas import SLOT_AND_ID_COLUMNS
from tests.builders import write_input_files, make_stock_row, values
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.test_id_suggestions import brute_force_suggestions

# Correcting the mistyped ID makes L2A1 the batch with the most stock, so the order of the two steps matters.
SLOT_ROWS = [
    make_stock_row(material_id="R", batch_id=name, plant=name, qty_01=1)
    for name in ("L1A1", "L2A1", "L2A 1")
]


def replace_batch_ids(table, id_mapping):
    batch_ids = [
        id_mapping.get(
            tuple(row[name] for name in SLOT_AND_ID_COLUMNS), row["batch_id"]
        )
        for row in table.to_pylist()
    ]
    return table.set_column(
        table.column_names.index("batch_id"),
        "batch_id",
        pa.array(batch_ids, pa.string()),
    )


def test_repair_corrects_then_merges_and_is_idempotent(spark, tmp_path, store):
    data_dir = write_input_files(
        tmp_path / "start",
        batch_stock=generate_edge_case_tables()["batch_stock"] + SLOT_ROWS,
    )
    stock = run_sql(data_dir, f"SELECT *, batch_id AS first_id FROM ({SUM_STOCK})")
    stock = replace_batch_ids(
        stock,
        {
            row[:4]: row[4]
            for row in brute_force_suggestions(data_dir)
            if row[4] is not None
        },
    )
    survivors = run_sql(
        write_input_files(tmp_path / "corrected", batch_stock=stock), SLOT_SURVIVORS
    ).to_pylist()
    stock = replace_batch_ids(
        stock, {tuple(row.values())[:4]: row["keep_batch_id"] for row in survivors}
    )
    totals_sql = f"SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS}, count(*) FILTER (first_id <> batch_id) AS renumbered_rows"
    expected = run_sql(
        write_input_files(tmp_path / "merged", batch_stock=stock),
        f"{totals_sql} FROM batch_stock GROUP BY ALL",
    )
    changed_rows = [
        row for row in stock.to_pylist() if row["first_id"] != row["batch_id"]
    ]

    statuses = []
    for _ in range(2):
        assert_same_table(
            batch_id_repair(spark, data_dir, store.folder, statuses.append).toArrow(),
            expected,
        )
    assert statuses == [LoadStatus.loaded(len(changed_rows)), LoadStatus.loaded(0)]
    mapping = {
        (
            *(row[name] for name in SLOT_AND_ID_COLUMNS[:3]),
            row["first_id"],
            row["batch_id"],
        )
        for row in changed_rows
    }
    assert values(store.read(repair.ID_MAPPING), "*") == sorted(mapping, key=repr)
    assert ("R", "RED032", "A01", "L1A1", "L2A1") in mapping


def test_repair_rolls_back_on_stock_loss(spark, tmp_path, store, monkeypatch):
    original_lookup, statuses = repair.lookup, []
    monkeypatch.setattr(
        repair,
        "lookup",
        lambda *args: original_lookup(*args).filter(col("plant") != "L1A1"),
    )
    stored_df = batch_id_repair(
        spark,
        write_input_files(tmp_path, batch_stock=SLOT_ROWS),
        store.folder,
        statuses.append,
    )
    assert statuses[0].out_message.startswith("TOTALS_CHANGED: ")
    assert values(stored_df, "batch_id", "renumbered_rows") == [
        ("L1A1", 0),
        ("L2A 1", 0),
        ("L2A1", 0),
    ]
    with pytest.raises(LookupError):
        store.read(repair.ID_MAPPING)


def test_repair_rolls_back_on_stock_loss_in_unmodified_slot(
    spark, tmp_path, store, monkeypatch
):
    original_replace = repair.Update.replace
    statuses = []
    monkeypatch.setattr(
        repair.Update,
        "replace",
        lambda *args: original_replace(*args[:2], args[2].filter("material_id = 'R'")),
    )
    data_dir = write_input_files(
        tmp_path, batch_stock=[*SLOT_ROWS, make_stock_row(qty_01=5)]
    )
    assert batch_id_repair(spark, data_dir, store.folder, statuses.append).count() == 4
    assert (
        statuses[0].out_message == "TOTALS_CHANGED: the stock of 1 slots would change"
    )

"""Tests that store updates are atomic and only ever delete files they wrote themselves."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit
from pyspark.sql.types import StructType

from stockaudit import Store, Table, guarded_load
from stockaudit.jobs.tables import (
    append_rows,
    create_table,
    replace_rows_by_key,
    truncate_table,
)
from stockaudit.operators.aggregates import sum_by
from stockaudit.schemas import LONG, build_schema
from stockaudit.sources import store as store_module
from stockaudit.sources.files import HadoopFileSystem
from stockaudit.sources.scratch import get_shared_folder
from stockaudit.sources.store import SchemaMismatchError
from tests.builders import values

NUMBERS_TABLE = Table("numbers", build_schema(id=LONG))
OTHERS_TABLE = Table("others", build_schema(id=LONG))
TOTALS_TABLE = Table(
    "totals",
    build_schema(id=LONG, total=LONG),
    ["id"],
    lambda df: sum_by(df, ["id"], ["total"]),
)


def list_data_dirs(store):
    return set(Path(store.folder, "data").iterdir())


def test_update_is_visible_to_readers_only_after_commit(spark, store):
    with store.update() as update:
        update.append(NUMBERS_TABLE, spark.range(2))
        update.progress["step"] = 1
        assert update.read(NUMBERS_TABLE).count() == 2
        assert not store.has(NUMBERS_TABLE)
    reopened_store = Store(spark, store.folder)
    assert values(reopened_store.read(NUMBERS_TABLE), "id") == [(0,), (1,)]
    assert reopened_store.progress() == {"step": 1}


def test_failed_update_rolls_back_and_leaves_no_orphan_files(spark, store):
    with store.update() as update:
        update.append(NUMBERS_TABLE, spark.range(2))
    dirs_before = list_data_dirs(store)
    with pytest.raises(ZeroDivisionError), store.update() as update:
        update.replace(NUMBERS_TABLE, spark.range(5))
        update.append(OTHERS_TABLE, spark.range(5))
        update.progress["step"] = 1 / 0
    assert store.read(NUMBERS_TABLE).count() == 2 and not store.has(OTHERS_TABLE)
    assert list_data_dirs(store) == dirs_before


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, store):
    with store.update() as update:
        update.append(NUMBERS_TABLE, spark.range(1))
    snapshot_df = store.read(NUMBERS_TABLE)
    with store.update() as update:
        update.replace(NUMBERS_TABLE, snapshot_df.selectExpr("id + 1 AS id"))
    assert (values(snapshot_df, "id"), values(store.read(NUMBERS_TABLE), "id")) == (
        [(0,)],
        [(1,)],
    )
    (superseded_dir,) = store.unused_folders()
    assert all(superseded_dir in path for path in snapshot_df.inputFiles())


def test_writes_to_table_copy_do_not_modify_source(spark, store, tmp_path):
    source_dir = tmp_path / "original"
    spark.range(3).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    create_table(store, NUMBERS_TABLE, lambda: spark.read.parquet(str(source_dir)))
    append_rows(store, NUMBERS_TABLE, spark.range(1))
    assert store.read(NUMBERS_TABLE).count() == 4
    truncate_table(store, NUMBERS_TABLE)
    assert store.read(NUMBERS_TABLE).isEmpty() and store.read(
        NUMBERS_TABLE
    ).columns == ["id"]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_table_copy_is_unaffected_by_source_overwrite_or_deletion(
    spark, store, tmp_path
):
    source_path = tmp_path / "original.parquet"
    for number in (1, 2):
        pq.write_table(pa.table({"id": [number]}), source_path)
        create_table(store, NUMBERS_TABLE, lambda: spark.read.parquet(str(source_path)))
        assert values(store.read(NUMBERS_TABLE), "id") == [(1,)]
    source_path.unlink()
    create_table(store, NUMBERS_TABLE, lambda: spark.read.parquet(str(source_path)))
    assert values(store.read(NUMBERS_TABLE), "id") == [(1,)]


def test_schema_mismatch_with_stored_table_is_rejected(spark, store):
    narrow_table, wide_table = (
        Table("codes", StructType.fromDDL(f"code VARCHAR({width})"))
        for width in (1, 30)
    )
    create_table(store, narrow_table)
    for operation in (create_table, truncate_table, Store.read):
        with pytest.raises(SchemaMismatchError, match=r"created as .*varchar\(1\)"):
            operation(store, wide_table)
    assert guarded_load(store, wide_table, spark.range(100)).outcome == "failed"
    assert store.read(narrow_table).isEmpty()


def test_replace_by_key_rewrites_only_affected_files_and_survives_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    create_table(store, NUMBERS_TABLE, lambda: spark.range(0, 40, numPartitions=4))
    for key in (5, 15, 25, 35):
        files_before = dict(values(store.read(NUMBERS_TABLE), "id", input_file_name()))
        with store.update() as update:
            replace_rows_by_key(
                update,
                NUMBERS_TABLE,
                spark.range(key, key + 1),
                spark.range(100 + key, 101 + key),
            )
        files_after = dict(values(store.read(NUMBERS_TABLE), "id", input_file_name()))
        assert store.read(NUMBERS_TABLE).count() == 40 and set(files_before) ^ set(
            files_after
        ) == {key, 100 + key}
        if key == 5:
            assert {
                row_id
                for row_id in files_after
                if files_before.get(row_id) == files_after[row_id]
            } == set(range(10, 40))


def test_concurrent_write_conflict_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as slow_update:
        slow_update.create(NUMBERS_TABLE)
        with Store(spark, store.folder).update() as fast_update:
            fast_update.create(OTHERS_TABLE)
    assert store.has(OTHERS_TABLE) and not store.has(NUMBERS_TABLE)


def test_latest_version_lookup_uses_logarithmic_number_of_probes(
    spark, store, monkeypatch
):
    for step in range(1, 70):
        with store.update() as update:
            update.progress["step"] = step
        assert Store(spark, store.folder).progress() == {"step": step}
    probed_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: probed_paths.append(path) or original_exists(fs, path),
    )
    assert Store(spark, store.folder).version() == 69 and len(probed_paths) <= 14


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    for row_count in (50_000, 2, 2, 2, 2, 2):
        with store.update() as update:
            update.append(
                TOTALS_TABLE,
                spark.range(0, row_count, numPartitions=1).withColumn("total", lit(1)),
            )
        if row_count > 2:
            (large_file,) = store.read(TOTALS_TABLE).inputFiles()
    files = store.read(TOTALS_TABLE).inputFiles()
    assert large_file in files and len(files) <= 3
    assert values(store.read(TOTALS_TABLE).filter("id < 3"), "id", "total") == [
        (0, 6),
        (1, 6),
        (2, 1),
    ]


def test_reading_unknown_table_raises(store):
    with pytest.raises(LookupError, match="numbers"):
        store.read(NUMBERS_TABLE)


def test_store_defaults_to_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Store(spark).folder


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

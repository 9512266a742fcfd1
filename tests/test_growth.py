"""Check shuffle volume when intermediate tables are too large to broadcast. All data is synthetic."""

import uuid

import pytest

from stockaudit import settings
from tests.builders import (
    SINGLE_CATEGORY_ALLOW_LIST,
    catalog,
    write_input_files,
    make_posting,
    make_stock_row,
)
from tests.comparison import QUERIES, assert_same_table, run_sql, get_reference_sql

QUIET_SLOTS, FAULTY_SLOTS = 20_000, 300


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write many clean slots with one valid batch row each, and a few with conflicting, mistyped and numeric ids."""
    rows = [
        make_stock_row(material_id=f"Q{slot}", qty_01=slot)
        for slot in range(QUIET_SLOTS)
    ]
    batch_ids = ("L1A1", "L2A1", "L2A 1", "0042")
    rows += [
        make_stock_row(material_id=f"F{slot}", batch_id=batch_id, qty_01=1)
        for slot in range(FAULTY_SLOTS)
        for batch_id in batch_ids
    ]
    postings = [
        make_posting(slot, material_id=f"F{slot}", batch_id="L3A1")
        for slot in range(FAULTY_SLOTS)
    ]
    # A single-rule catalog keeps the labels small enough to broadcast, as they always are at the default threshold.
    tables = {
        "allowed_categories": SINGLE_CATEGORY_ALLOW_LIST,
        "rule_catalog": catalog(("5", "rule 5")),
        "stock_postings": postings,
    }
    return write_input_files(
        tmp_path_factory.mktemp("growth"), batch_stock=rows, **tables
    )


@pytest.fixture
def stages_of(spark, data_dir, configure):
    """Yield a function that runs a query, checks it against any reference SQL, and returns its stage metrics."""
    configure(settings.BROADCAST_BYTES.key, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_query(name, data_dir=data_dir):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        result = QUERIES[name](spark, data_dir).toArrow()
        if reference_sql := get_reference_sql(QUERIES[name]):
            assert_same_table(result, run_sql(data_dir, reference_sql))
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        tracked_stage_ids = [
            stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
        ]
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in tracked_stage_ids
        ]

    yield run_query
    sc.setLocalProperty("spark.jobGroup.id", None)


def count_full_shuffles(stages):
    """Count the stages whose shuffle write record count exceeds 90% of the number of clean slots."""
    return sum(stage.shuffleWriteRecords() > QUIET_SLOTS * 0.9 for stage in stages)


def test_repair_shuffles_clean_slots_only_for_sums_and_id_counts(stages_of):
    assert 0 < count_full_shuffles(stages_of("batch_id_repair")) <= 3


def test_numeric_test_impact_shuffles_only_affected_slots(stages_of):
    assert count_full_shuffles(stages_of("numeric_test_impact")) == 0


def test_refresh_shuffles_clean_slots_only_for_writes_and_id_and_category_checks(
    stages_of, monkeypatch
):
    monkeypatch.setattr("stockaudit.jobs.reports.MAX_NAMED_ZONES", 10)
    assert 0 < count_full_shuffles(stages_of("audit_report_refresh")) <= 6


def test_suggestions_avoid_row_explosion_for_small_slots(stages_of):
    assert (
        max(stage.shuffleWriteRecords() for stage in stages_of("batch_id_suggestions"))
        < 10 * FAULTY_SLOTS
    )


def test_rows_without_matching_key_are_not_shuffled(stages_of):
    assert count_full_shuffles(stages_of("rows_with_key")) == count_full_shuffles(
        stages_of("duplicate_keys")
    )


def test_history_shuffles_clean_slots_only_for_id_and_category_checks(
    stages_of, configure
):
    configure(settings.TASK_ROWS.key, 100)
    assert 0 < count_full_shuffles(stages_of("findings_history")) <= 5


def test_backlog_shuffles_clean_slots_only_for_id_and_category_checks(stages_of):
    assert 0 < count_full_shuffles(stages_of("findings_backlog")) <= 5


def test_backlog_shuffles_clean_slots_once_for_category_check(stages_of, configure):
    configure(settings.TASK_ROWS.key, 5_000)
    # The other two shuffles find the second id of each slot.
    assert count_full_shuffles(stages_of("findings_backlog")) == 3


def test_backlog_shuffles_rows_of_large_slots_once(stages_of, tmp_path):
    rows = [
        make_stock_row(
            material_id=f"F{i % FAULTY_SLOTS}", batch_id=batch_id, created_by=f"U{i}"
        )
        for i in range(QUIET_SLOTS // 2)
        for batch_id in ("L1A1", "L2A1")
    ]
    large_slots_dir = write_input_files(
        tmp_path,
        batch_stock=rows,
        allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
        stock_postings=[make_posting(1)],
    )
    assert count_full_shuffles(stages_of("findings_backlog", large_slots_dir)) == 1


def test_backlog_shuffles_only_ids_for_postings_without_duplicates(stages_of, tmp_path):
    postings = [
        make_posting(i, changed_by=uuid.uuid4().hex) for i in range(QUIET_SLOTS)
    ]
    tables = {
        "allowed_categories": SINGLE_CATEGORY_ALLOW_LIST,
        "stock_postings": postings + postings[:100],
    }
    stages = stages_of(
        "findings_backlog",
        write_input_files(tmp_path, batch_stock=[make_stock_row()], **tables),
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * len(postings)


def assert_grouped_in_bounded_tasks(stages, rows_per_task):
    """Assert that the scan buffers no rows and that aggregation tasks average under 1.5x ``rows_per_task`` rows."""
    (scan_stage,) = [
        stage
        for stage in stages
        if min(stage.inputRecords(), stage.shuffleWriteRecords()) >= QUIET_SLOTS
    ]
    (agg_stage,) = [
        stage for stage in stages if stage.shuffleReadRecords() >= QUIET_SLOTS
    ]
    assert scan_stage.peakExecutionMemory() == 0
    assert agg_stage.shuffleReadRecords() / agg_stage.numTasks() < 1.5 * rows_per_task


def test_id_shapes_are_counted_in_bounded_tasks(stages_of, configure):
    configure(settings.TASK_ROWS.key, 1_000)
    assert_grouped_in_bounded_tasks(stages_of("batch_id_shapes"), 1_000)


def test_hotspots_are_counted_in_bounded_tasks(stages_of, configure):
    configure(settings.TASK_ROWS.key, 1_000)
    assert_grouped_in_bounded_tasks(stages_of("malformed_hotspots"), 1_000)


def test_monthly_trend_is_counted_in_bounded_tasks(stages_of, configure):
    configure(settings.TASK_ROWS.key, 1_000)
    assert_grouped_in_bounded_tasks(stages_of("malformed_monthly_trend"), 1_000)


def test_monthly_trend_scan_does_not_buffer_rows_with_many_chunks(stages_of, configure):
    configure(settings.TASK_ROWS.key, 80)
    assert_grouped_in_bounded_tasks(stages_of("malformed_monthly_trend"), 80)


def test_union_of_rules_shuffles_clean_slots_only_for_id_and_category_checks(stages_of):
    assert 0 < count_full_shuffles(stages_of("union_distinct")) <= 5

"""Tests that the stock and report jobs are idempotent and recover from interruptions."""

from datetime import date

import pytest
from pyspark.sql.functions import input_file_name

from stockaudit import audit_findings, settings
from stockaudit.jobs import history, reports, scope_reports, stock
from stockaudit.jobs.guard import load_log
from stockaudit.plans.rules import find_malformed_open_empty
from stockaudit.queries import stock_jobs
from stockaudit.schemas import ATTRIBUTES, BUCKETS
from stockaudit.sources.exports import read_export_files
from stockaudit.sources.inputs import InputTables
from tests.builders import (
    SINGLE_CATEGORY_ALLOW_LIST,
    DEFAULT_CATALOG,
    make_allow_list,
    make_arrow_table,
    write_input_files,
    make_dataframe,
    make_posting,
    make_stock_row,
    values,
)
from tests.comparison import assert_query_matches_sql, assert_same_table
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def configured_dir(tmp_path):
    return write_input_files(
        tmp_path / "input",
        allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
        rule_catalog=DEFAULT_CATALOG,
    )


def test_scope_audits_resume_after_crash(spark, configured_dir, store, stop_at_publish):
    rows = [
        make_stock_row(material_type=name, batch_id="1")
        for name in ("", "MADE", "made", None)
    ]
    inputs = InputTables(spark, write_input_files(configured_dir, batch_stock=rows))
    tables = (inputs.stock, inputs.allowed, inputs.catalog)

    stop_at_publish(1, after=True)
    with pytest.raises(OSError):
        scope_reports.audit_all_scopes(store, *tables, scopes_per_step=2)
    initial_file_layout = values(
        store.read(scope_reports.SCOPE_REPORTS), "material_type", input_file_name()
    )
    assert values(store.read(scope_reports.PENDING_SCOPES), "material_type") == [
        ("made",)
    ]
    scope_reports.audit_all_scopes(store, *tables, scopes_per_step=2)
    assert values(store.read(scope_reports.SCOPE_REPORTS), "material_type") == [
        ("",),
        ("MADE",),
        ("made",),
    ]
    assert (
        values(
            store.read(scope_reports.SCOPE_REPORTS), "material_type", input_file_name()
        )[:2]
        == initial_file_layout
    )
    scope_report_df = scope_reports.read_scope_report(store, "", "1000")
    assert values(scope_report_df, "material_type", "rule_label") == [("", "rule 1")]


def test_rerun_overwrites_one_scope_or_all_scopes(spark, tmp_path, store):
    def make_input_dir(name, *rows):
        return write_input_files(
            tmp_path / name,
            batch_stock=rows,
            allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
            rule_catalog=DEFAULT_CATALOG,
        )

    def get_reported_material_types(data_dir, *scope):
        report_df = stock_jobs.audit_report_every_scope(
            spark, data_dir, store.folder, *scope
        )
        return sorted(row.material_type for row in report_df.collect())

    old_dir = make_input_dir(
        "old",
        make_stock_row(batch_id="1"),
        make_stock_row(batch_id="1", material_type="TRAD"),
    )
    new_dir = make_input_dir(
        "new", make_stock_row(), make_stock_row(batch_id="1", material_type="SEMI")
    )
    assert get_reported_material_types(old_dir) == ["MADE", "TRAD"]
    assert get_reported_material_types(new_dir, "MADE", "1000") == ["TRAD"]
    assert get_reported_material_types(new_dir) == ["SEMI"]


def test_refresh_picks_up_catalog_changes(spark, configured_dir, store):
    write_input_files(
        configured_dir,
        batch_stock=[make_stock_row(batch_id="1")],
        stock_postings=[make_posting(1, batch_id="2")],
    )
    stock_jobs.audit_report_refresh(spark, configured_dir, store.folder)
    write_input_files(configured_dir, rule_catalog=DEFAULT_CATALOG)
    report_df = stock_jobs.audit_report_refresh(spark, configured_dir, store.folder)
    assert values(report_df, "batch_id", "finding_count") == [("1", 2), ("2", 2)]


def test_incremental_refresh_matches_full_audit(
    spark, tmp_path, store, stop_at_publish
):
    tables = generate_edge_case_tables(seed=1)
    postings = tables.pop("stock_postings")
    data_dir = write_input_files(
        write_input_files(tmp_path, **tables),
        rule_catalog=DEFAULT_CATALOG,
        stock_postings=postings[:500],
    )
    stock_jobs.audit_report_refresh(spark, data_dir, store.folder)

    write_input_files(data_dir, stock_postings=postings[400:])
    stop_at_publish(1, after=True)
    with pytest.raises(OSError):
        stock_jobs.audit_report_refresh(spark, data_dir, store.folder)
    assert_query_matches_sql(
        spark, data_dir, "audit_report_refresh", store_dir=store.folder
    )


def test_small_refresh_prunes_stock_scan_and_finds_key_collisions(
    spark, store, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    rows = [make_stock_row(material_id=f"M{number}") for number in range(8_000)]
    rows.append(
        make_stock_row(
            material_id="M7R", grid_value="ED032A", stock_category="01", batch_id="L01"
        )
    )
    allowed_df = make_dataframe(spark, "allowed_categories", SINGLE_CATEGORY_ALLOW_LIST)
    catalog_df = make_dataframe(spark, "rule_catalog", DEFAULT_CATALOG)
    reports.ensure_report(
        store,
        make_dataframe(spark, "batch_stock", rows),
        "first",
        allowed_df,
        catalog_df,
    )

    postings_df = make_dataframe(
        spark, "stock_postings", [make_posting(1, material_id="M7", batch_id="L2A1")]
    )
    affected_df = reports.filter_affected_zones(
        store.read(reports.REPORTED_STOCK),
        postings_df,
        store.progress()["category_lengths"],
    )
    assert sorted(row.material_id for row in affected_df.collect()) == ["M7", "M7R"]
    scans = affected_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        scans.size() == 1
        and scans.head().metrics().apply("numOutputRows").value() < len(rows) / 3
    )

    monkeypatch.setattr(reports, "MAX_NAMED_ZONES", 0)
    joined_df = reports.filter_affected_zones(
        store.read(reports.REPORTED_STOCK),
        postings_df,
        store.progress()["category_lengths"],
    )
    assert values(joined_df, "*") == values(affected_df, "*")


@pytest.mark.parametrize(
    "budget", [5_000, 500], ids=["many unrelated rows pass", "all rows pass"]
)
def test_delta_is_independent_of_prefilter_selectivity(
    spark, mixed_dir, configure, budget
):
    configure(settings.BROADCAST_BYTES.key, budget)
    assert_query_matches_sql(spark, mixed_dir, "findings_delta")


def test_history_resumes_completes_open_month_and_reopens_finding(
    spark, configured_dir, store, stop_at_publish
):
    write_input_files(
        configured_dir,
        batch_stock=[make_stock_row(batch_id="1", qty_01=5)],
        stock_postings=[
            make_posting(1, 30.99, batch_id="1", qty_01=-5),
            make_posting(2, 70, material_id="M2"),
        ],
    )
    january = date(2026, 1, 1)
    march = date(2026, 3, 1)
    interval_columns = ("rule_code", "opened_in", "closed_in")

    stop_at_publish(2)
    with pytest.raises(OSError):
        stock_jobs.findings_history(spark, configured_dir, store.folder)
    assert values(store.read(history.HISTORY), *interval_columns) == [("3", None, None)]
    resumed_df = stock_jobs.findings_history(spark, configured_dir, store.folder)
    assert values(resumed_df, *interval_columns) == [
        ("1", january, None),
        ("3", None, january),
    ]

    write_input_files(
        configured_dir, stock_postings=[make_posting(3, 80, batch_id="1", qty_02=1)] * 2
    )
    for _ in range(2):
        completed_df = stock_jobs.findings_history(spark, configured_dir, store.folder)
        assert values(completed_df, *interval_columns) == [
            ("1", january, march),
            ("3", None, january),
            ("3", march, None),
        ]

    write_input_files(
        configured_dir, allowed_categories=make_allow_list(("1000", "N02"))
    )
    restated_df = stock_jobs.findings_history(
        spark, configured_dir, store.folder
    ).filter("rule_code = '6'")
    assert values(restated_df, "material_id", "opened_in") == [
        ("M1", None),
        ("M2", march),
    ]


def test_republishing_overwrites_clean_and_quarantine_tables(spark, store):
    allowed_df = make_dataframe(spark, "allowed_categories", SINGLE_CATEGORY_ALLOW_LIST)
    for rows in (
        [make_stock_row(), make_stock_row(batch_id="1")],
        [make_stock_row(material_id="M2")],
    ):
        stock.publish_audited_stock(
            store, make_dataframe(spark, "batch_stock", rows), allowed_df
        )
    assert values(store.read(stock.CLEAN_STOCK), "material_id") == [("M2",)]
    assert store.read(stock.QUARANTINED_STOCK).isEmpty()


def test_balance_merge_deduplicates_replayed_postings(spark, mixed_dir, store):
    stock_jobs.stock_balance_merge(spark, mixed_dir, store.folder)
    assert_query_matches_sql(
        spark, mixed_dir, "stock_balance_merge", store_dir=store.folder
    )


def test_blocking_resolves_rule_1_and_is_idempotent(spark, mixed_dir, store):
    statuses = []
    first_run_df = stock_jobs.block_empty_malformed(
        spark, mixed_dir, store.folder, statuses.append
    )
    second_run_df = stock_jobs.block_empty_malformed(
        spark, mixed_dir, store.folder, statuses.append
    )
    assert find_malformed_open_empty(first_run_df).isEmpty()
    assert_same_table(second_run_df.toArrow(), first_run_df.toArrow())
    logged_counts = [
        row.rows_affected for row in load_log(store).orderBy("version").collect()
    ]
    assert (
        logged_counts == [first_run_df.filter("was_updated").count(), 0]
        and logged_counts[0] > 0
    )
    assert [status.rows_affected for status in statuses] == logged_counts


def test_export_files_round_trip_and_can_be_audited(spark, tmp_path, store):
    rows = [
        make_stock_row(
            batch_id='" 1', plant=None, changed_by="", qty_01="-0.125", qty_02=None
        ),
        make_stock_row(plant="Ñ"),
    ]
    columns = [*ATTRIBUTES, *BUCKETS]
    lines = [
        "|".join(r"\N" if row[name] is None else str(row[name]) for name in columns)
        for row in rows
    ]
    # The header and the truncated line are deliberately invalid and should be rejected.
    (tmp_path / "export.txt").write_text(
        "\n".join(["|".join(columns), *lines, "", "cut|off"]), encoding="utf-8"
    )

    stock.ingest_export(store, read_export_files(spark, str(tmp_path / "export.txt")))
    ingested_df = store.read(stock.INGESTED_STOCK)
    assert_same_table(
        ingested_df.select(columns).toArrow(), make_arrow_table("batch_stock", rows)
    )
    assert values(
        store.read(stock.REJECTED_LINES), "file_name", "reject_reason", "raw_line"
    ) == [
        ("export.txt", "empty", ""),
        ("export.txt", "field_count", "cut|off"),
        ("export.txt", "quantity", "|".join(columns)),
    ]
    assert values(
        audit_findings(
            ingested_df,
            make_dataframe(spark, "allowed_categories", SINGLE_CATEGORY_ALLOW_LIST),
        ),
        "rule_code",
    ) == [("3",)]

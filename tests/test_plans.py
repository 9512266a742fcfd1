"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from stockaudit import settings
from stockaudit.queries import analysis, audit, orders
from tests.comparison import assert_query_matches_sql


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def find_stock_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "batch_stock" in line
    ]


def test_report_pushes_down_scope_filters_and_shuffles_full_rows_once(plan_of):
    plan = plan_of(audit.audit_report)
    scans = find_stock_scans(plan)
    assert scans and all(
        "EqualTo(material_type,MADE)" in scan and "EqualTo(sales_org,1000)" in scan
        for scan in scans
    )
    assert sum("qty_01" in scan for scan in scans) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*valuation_type", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


@pytest.mark.parametrize(
    "hot_rows, ways", [(10**6, 1), (30, 2)], ids=["no hot slot", "hot slots"]
)
def test_quantities_are_shuffled_once_above_broadcast_threshold(
    spark, plan_of, configure, mixed_dir, hot_rows, ways
):
    configure(settings.BROADCAST_BYTES.key, 3_000)
    configure(settings.HOT_KEY_ROWS.key, hot_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = plan_of(audit.audit_findings).splitlines()
    assert any(
        re.search(r"SortMergeJoin \[_sort_prefix#\d+L, _key.*LeftOuter", line)
        for line in lines
    )

    exchange_counts, ancestors = [], {}
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line[depth:]}
        if "FileScan" in line and "qty_01" in line:
            exchange_counts.append(
                sum(node.startswith("Exchange") for node in ancestors.values())
            )
    assert exchange_counts == [1] * ways
    assert_query_matches_sql(spark, mixed_dir, "audit_findings")


@pytest.mark.parametrize(
    "query",
    [audit.multiple_batches, audit.missing_categories, audit.disallowed_category],
)
def test_attribute_rules_prune_quantity_columns(plan_of, query):
    scans = find_stock_scans(plan_of(query))
    assert scans and not any("qty_" in scan for scan in scans)


def test_material_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*20, Partial", plan_of(analysis.worst_materials)
    )


def test_running_sums_and_downstream_windows_share_one_shuffle(plan_of):
    plan = plan_of(analysis.findings_delta)
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(_sort_prefix.*valuation_type", plan)
        )
        == 1
    )


def test_reconciliation_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(orders.order_extract_reconcile)
    assert plan.count("Exchange") == 1 and "header_note" not in plan

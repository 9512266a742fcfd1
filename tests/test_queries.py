"""Tests that queries match their reference SQL on sample tables mixed with edge-case rows."""

import pytest

from stockaudit.queries import audit_sql
from stockaudit.queries.audit import audit_report
from tests.comparison import (
    QUERIES_WITH_REFERENCE_SQL,
    assert_query_matches_sql,
    assert_same_table,
    run_sql,
)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, mixed_dir, name):
    assert_query_matches_sql(spark, mixed_dir, name)


@pytest.mark.parametrize("name", ["audit_report", "audit_report_unscoped"])
def test_report_matches_reference_sql_when_rule_6_has_distinct_label(
    spark, larger_sample_dir, name
):
    assert_query_matches_sql(spark, larger_sample_dir, name)


@pytest.mark.parametrize("mode", ["format", "duplicates"])
def test_report_accepts_custom_numeric_pattern_in_both_modes(spark, mixed_dir, mode):
    default_sql = (
        audit_sql.AUDIT_REPORT_UNSCOPED
        if mode == "format"
        else audit_sql.AUDIT_REPORT_DUPLICATES_MODE
    )
    pattern = "[0-9A-Z]*[0-4][A-Z]."
    expected = run_sql(mixed_dir, default_sql.replace("'[0-9]+'", f"'{pattern}'"))
    assert expected.num_rows != run_sql(mixed_dir, default_sql).num_rows
    assert_same_table(
        audit_report(
            spark, mixed_dir, None, None, mode, numeric_pattern=pattern
        ).toArrow(),
        expected,
    )

"""Test the audit on handwritten rows with known findings."""

from collections import Counter

import pytest

from stockaudit import AuditOptions, audit_findings, audit_report, settings
from stockaudit.plans.audit import findings_rule_by_rule
from stockaudit.queries import audit as queries
from stockaudit.schemas import ATTRIBUTES, LISTING_COLUMNS, MissingColumnsError
from tests.builders import (
    SINGLE_CATEGORY_ALLOW_LIST,
    DEFAULT_CATALOG,
    make_allow_list,
    make_arrow_table,
    catalog,
    write_input_files,
    make_dataframe,
    make_stock_row,
    values,
)

ALLOWED = make_allow_list(
    ("1000", "A01"), ("O2", "A01"), (" O2", " N02 "), ("O3", "102")
)

# Each case is (material ID, overrides to a valid row, rule codes its batch row violates, missing category if any).
CASES = [
    ("sound", {"qty_01": 5}, "", None),
    ("numeric id", {"batch_id": "12345"}, "1", None),
    (
        "space, last bucket",
        {"batch_id": "L 1A1", "deletion_flag": "X", "qty_13": 2},
        "2",
        None,
    ),
    ("ending, negative stock", {"batch_id": "L1ZZ", "qty_07": -1}, "3", None),
    ("sound but blocked", {"deletion_flag": "X", "qty_02": 1}, "4", None),
    ("blocked and empty", {"batch_id": "L1ZZ", "deletion_flag": "X"}, "", None),
    ("cancelling rows", {"batch_id": "L1ZZ", "qty_01": 5}, "1", None),
    ("cancelling rows", {"batch_id": "L1ZZ", "qty_01": -5}, "1", None),
    (
        "buckets never cancel",
        {"batch_id": "L1ZZ", "qty_01": 5, "qty_02": -5},
        "3",
        None,
    ),
    ("null flag", {"batch_id": "L1ZZ", "deletion_flag": None, "qty_01": 1}, "", None),
    ("null bucket", {"batch_id": "L1ZZ", "qty_01": None}, "", None),
    (
        "null bucket and stock",
        {"batch_id": "L1ZZ", "qty_01": None, "qty_02": 1},
        "3",
        None,
    ),
    ("two batches", {}, "5", None),
    ("two batches", {"batch_id": "L2A1", "plant": "P2"}, "5", None),
    ("two batches", {"batch_id": "L3ZZ", "deletion_flag": "X"}, "5", None),
    ("two plants", {}, "", None),
    ("two plants", {"plant": "P2"}, "", None),
    ("blocked rival", {}, "", None),
    ("blocked rival", {"batch_id": "L2A1", "deletion_flag": "X"}, "", None),
    ("null rival", {}, "5", None),
    ("null rival", {"batch_id": None}, "5", None),
    (
        "null slot",
        {"batch_id": "L1ZZ", "grid_value": None, "deletion_flag": "X", "qty_01": 1},
        "24",
        "A01",
    ),
    ("M17", {"grid_value": "1032"}, "5", None),
    ("M171", {"grid_value": "032", "batch_id": "L2A1"}, "5", None),
    ("wrong valuation", {"valuation_type": "034"}, "7", None),
    ("empty valuation", {"valuation_type": ""}, "", None),
    ("long valuation", {"valuation_type": "XRED032"}, "7", None),
    ("null valuation", {"valuation_type": None}, "", None),
    ("wrong category", {"stock_category": "R03", "batch_id": "L1R3"}, "8", "A01"),
    ("unlisted organisation", {"sales_org": "O9"}, "8", None),
    ("padded allow-list", {"sales_org": "O2"}, "", "N02"),
    ("covered elsewhere", {"sales_org": "O2"}, "", None),
    (
        "covered elsewhere",
        {"sales_org": "O2", "plant": "P2", "stock_category": "N02", "batch_id": "L1N2"},
        "",
        None,
    ),
    ("padded category", {"stock_category": "A01 "}, "18", "A01"),
    (
        "numeric, right ending",
        {"sales_org": "O3", "stock_category": "102", "batch_id": "55512"},
        "1",
        None,
    ),
    ("malformed rival", {}, "", None),
    ("malformed rival", {"batch_id": "777"}, "1", None),
    ("two rules", {"batch_id": "L1ZZ", "valuation_type": "034"}, "17", None),
    ("null category", {"stock_category": None}, "8", "A01"),
    ("lower-case flag", {"batch_id": "L1ZZ", "deletion_flag": "x"}, "1", None),
]
ROWS = [
    make_stock_row(material_id=material, **overrides)
    for material, overrides, _, _ in CASES
]


def build_expected_findings():
    findings = set()
    for row, (_, _, rule_codes, missing_category) in zip(ROWS, CASES):
        findings |= {(*(row[name] for name in ATTRIBUTES), code) for code in rule_codes}
        if missing_category:
            placeholder_row = {name: row[name] for name in LISTING_COLUMNS} | {
                "stock_category": missing_category
            }
            findings.add((*(placeholder_row.get(name, "") for name in ATTRIBUTES), "6"))
    return sorted(findings, key=repr)


EXPECTED_FINDINGS = build_expected_findings()


@pytest.fixture(scope="module")
def stock(spark):
    return make_dataframe(spark, "batch_stock", ROWS)


@pytest.fixture(scope="module")
def allowed(spark):
    return make_dataframe(spark, "allowed_categories", ALLOWED)


def found(findings_df):
    return values(findings_df, *ATTRIBUTES, "rule_code")


@pytest.mark.parametrize("run_audit", [audit_findings, findings_rule_by_rule])
def test_findings_match_expected(stock, allowed, run_audit):
    assert len(EXPECTED_FINDINGS) == 33
    assert found(run_audit(stock, allowed)) == EXPECTED_FINDINGS


def test_findings_are_unchanged_with_broadcast_disabled(stock, allowed, configure):
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 2)
    assert found(audit_findings(stock, allowed)) == EXPECTED_FINDINGS


def test_findings_are_invariant_to_row_order_and_split_quantities(spark, allowed):
    split_rows = [
        row | {"qty_03": row["qty_03"] + amount}
        for row in ROWS
        for amount in (9_999_999_999, -9_999_999_999)
    ]
    assert (
        found(
            audit_findings(
                make_dataframe(spark, "batch_stock", split_rows[::-1]), allowed
            )
        )
        == EXPECTED_FINDINGS
    )


def test_tuple_key_mode_avoids_slot_key_collisions(stock, allowed):
    findings_df = audit_findings(stock, allowed, AuditOptions(key_mode="tuple"))
    assert found(findings_df) == [
        row for row in EXPECTED_FINDINGS if row[0] not in ("M17", "M171")
    ]


def test_well_formed_only_excludes_malformed_rows_from_rule_7(stock, allowed):
    findings_df = audit_findings(stock, allowed, AuditOptions(well_formed_only=True))
    assert found(findings_df) == [
        row for row in EXPECTED_FINDINGS if (row[0], row[-1]) != ("two rules", "7")
    ]


def test_duplicates_mode_requires_conflicting_batch_and_ignores_suffix(stock, allowed):
    findings_df = audit_findings(
        stock, allowed, AuditOptions(mode="duplicates")
    ).filter("rule_code < '5'")
    assert values(findings_df, "material_id", "rule_code") == [
        ("malformed rival", "1"),
        ("null slot", "4"),
        ("sound but blocked", "4"),
        ("space, last bucket", "4"),
    ]


def test_catalog_join_drops_duplicates_splits_and_merges_findings(
    spark, stock, allowed
):
    rows = catalog(
        ("1", "merged"),
        ("7", "merged"),
        (" 2", "doubled "),
        ("2", "doubled"),
        ("3", "one"),
        ("3", "two"),
    )
    rows += [
        {"rule_group": group, "rule_code": "5", "rule_label": "other group"}
        for group in ("LOTE ", "lote", None)
    ]
    report_df = audit_report(
        stock, allowed, make_dataframe(spark, "rule_catalog", rows)
    )
    assert Counter(values(report_df, "rule_label", "finding_count")) == {
        ("merged", 1): 8,
        ("merged", 2): 1,
        ("doubled", 2): 2,
        ("one", 1): 3,
        ("two", 1): 3,
    }


def test_scope_filter_is_applied_before_rules(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path,
        batch_stock=[
            make_stock_row(),
            make_stock_row(batch_id="L2A1", material_type="TRAD"),
        ],
        allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
        rule_catalog=DEFAULT_CATALOG,
    )
    assert queries.audit_report(spark, data_dir, "MADE", "1000").isEmpty()
    all_types_df = queries.audit_report(spark, data_dir, None, "1000")
    assert values(all_types_df, "batch_id", "rule_label") == [
        ("L1A1", "rule 5"),
        ("L2A1", "rule 5"),
    ]


def test_stock_partitioned_by_scope_preserves_leading_zeros(spark, tmp_path):
    stock_df = make_dataframe(
        spark,
        "batch_stock",
        [make_stock_row(sales_org="0100"), make_stock_row(sales_org="100")],
    )
    stock_df.write.partitionBy("material_type", "sales_org").parquet(
        str(tmp_path / "batch_stock.parquet")
    )
    data_dir = write_input_files(
        tmp_path,
        allowed_categories=SINGLE_CATEGORY_ALLOW_LIST,
        rule_catalog=DEFAULT_CATALOG,
    )
    report_df = queries.audit_report(spark, data_dir, "MADE", "0100")
    assert values(report_df, "sales_org", "rule_label") == [("0100", "rule 8")]


@pytest.mark.parametrize(
    "table, column",
    [
        ("batch_stock", "qty_07"),
        ("allowed_categories", "sales_org"),
        ("rule_catalog", "rule_group"),
    ],
)
def test_rejects_input_missing_required_column(spark, tmp_path, table, column):
    tables = {
        "batch_stock": ROWS,
        "allowed_categories": ALLOWED,
        "rule_catalog": DEFAULT_CATALOG,
    }
    tables[table] = make_arrow_table(table, tables[table]).drop_columns(column)
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks required columns: {column}"
    ):
        queries.audit_report(spark, write_input_files(tmp_path, **tables))


@pytest.mark.parametrize("option", ["mode", "key_mode"])
def test_rejects_unknown_option_value(option):
    with pytest.raises(ValueError, match=option):
        AuditOptions(**{option: "other"})

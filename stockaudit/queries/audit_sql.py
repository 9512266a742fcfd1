"""DuckDB SQL for the audit and its rules: one statement per rule, without the optimisations of the Spark plan."""

from collections.abc import Iterable

from stockaudit.schemas import ATTRIBUTES, BUCKETS, LISTING_COLUMNS, SLOT_AND_ID_COLUMNS

ATTRIBUTE_COLUMNS_SQL = ", ".join(ATTRIBUTES)
BUCKET_COLUMNS_SQL = ", ".join(BUCKETS)
LISTING_COLUMNS_SQL = ", ".join(LISTING_COLUMNS)
BUCKET_SUMS = ", ".join(f"sum({name})::DECIMAL(23,3) AS {name}" for name in BUCKETS)
PADDED_LISTING_COLUMNS_SQL = ", ".join(
    name if name in (*LISTING_COLUMNS, "stock_category") else f"'' AS {name}"
    for name in ATTRIBUTES
)

IS_EMPTY = "(" + " AND ".join(f"{name} = 0" for name in BUCKETS) + ")"
IS_STOCKED = "(" + " OR ".join(f"{name} <> 0" for name in BUCKETS) + ")"
IS_NUMERIC = "regexp_full_match(batch_id, '[0-9]+')"
HAS_SPACE = "contains(batch_id, ' ')"
HAS_WRONG_SUFFIX = "(batch_id[-2:] <> stock_category[1] || stock_category[-1])"
IS_MALFORMED = f"coalesce({IS_NUMERIC} OR {HAS_SPACE} OR {HAS_WRONG_SUFFIX}, false)"
IS_USABLE = f"(deletion_flag <> 'X' AND NOT {IS_MALFORMED})"
SLOT_KEY = "(material_id || grid_value || stock_category)"
DEFAULT_SCOPE = "material_type = 'MADE' AND sales_org = '1000'"

ALLOW_LIST = """(
    SELECT trim(sales_org, ' ') AS sales_org, trim(stock_category, ' ') AS stock_category FROM allowed_categories
)"""
CATALOG = """(
    SELECT trim(rule_code, ' ') AS rule_code, trim(rule_label, ' ') AS rule_label
    FROM rule_catalog WHERE rule_group = 'LOTE'
)"""
POSTINGS = "(SELECT DISTINCT * FROM stock_postings)"
STOCK_WITH_POSTINGS = f"""(
    SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL} FROM batch_stock
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL} FROM {POSTINGS}
)"""


def build_null_safe_condition(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> str:
    """Build a null-safe equality join condition on the given columns."""
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in columns
    )


def build_findings_sql(
    stock_table: str = "batch_stock",
    slot: str = SLOT_KEY,
    malformed: str = IS_MALFORMED,
) -> str:
    """Build the findings subquery for a stock table from a slot key expression and a malformed-id predicate."""
    return f"""(
    WITH batch_rows AS (SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS} FROM {stock_table} GROUP BY ALL),
    bad AS (FROM batch_rows WHERE {malformed}),
    good AS (FROM batch_rows ANTI JOIN bad USING ({", ".join(SLOT_AND_ID_COLUMNS)})),
    crowded AS (
        SELECT {slot} FROM good WHERE deletion_flag <> 'X' AND {SLOT_KEY} IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT [batch_id]) > 1
    ),
    unmet AS (
        FROM (SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM batch_rows)
        JOIN (SELECT DISTINCT * FROM {ALLOW_LIST}) USING (sales_org)
        ANTI JOIN batch_rows USING (material_id, sales_org, grid_value, stock_category)
    )
    SELECT {ATTRIBUTE_COLUMNS_SQL}, '1' AS rule_code FROM bad WHERE deletion_flag <> 'X' AND {IS_EMPTY}
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '2' FROM bad WHERE deletion_flag = 'X' AND {IS_STOCKED}
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '3' FROM bad WHERE deletion_flag <> 'X' AND {IS_STOCKED}
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '4' FROM good WHERE deletion_flag = 'X' AND {IS_STOCKED}
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '5' FROM batch_rows WHERE {SLOT_KEY} IS NOT NULL AND {slot} IN (FROM crowded)
    UNION ALL SELECT {PADDED_LISTING_COLUMNS_SQL}, '6' FROM unmet
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '7' FROM batch_rows WHERE NOT ends_with(grid_value, valuation_type)
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, '8' FROM batch_rows ANTI JOIN {ALLOW_LIST} USING (sales_org, stock_category)
)"""


def build_report_sql(findings_table: str) -> str:
    """Build the report query, which joins findings to the rule catalog and counts them by attributes and label."""
    return f"""
SELECT {ATTRIBUTE_COLUMNS_SQL}, rule_label, count(*) AS finding_count
FROM {findings_table} JOIN {CATALOG} USING (rule_code) GROUP BY ALL
"""


FINDINGS = build_findings_sql()
BATCH_ROWS = (
    f"(SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS} FROM batch_stock GROUP BY ALL)"
)
IS_MALFORMED_DUPLICATE = f"""({IS_NUMERIC} OR {HAS_SPACE}) AND {SLOT_KEY} IN (
    SELECT {SLOT_KEY} FROM batch_stock GROUP BY ALL HAVING count(DISTINCT [batch_id]) > 1
)"""

AUDIT_REPORT = build_report_sql(
    build_findings_sql(f"(FROM batch_stock WHERE {DEFAULT_SCOPE})")
)
AUDIT_REPORT_UNSCOPED = build_report_sql(FINDINGS)
AUDIT_REPORT_DUPLICATES_MODE = build_report_sql(
    build_findings_sql(malformed=IS_MALFORMED_DUPLICATE)
)
AUDIT_REPORT_EXACT_SLOTS = build_report_sql(
    build_findings_sql(slot="[material_id, grid_value, stock_category]")
)
AUDIT_FINDINGS = f"SELECT *, 1 AS weight FROM {FINDINGS}"
SUM_STOCK = f"SELECT * FROM {BATCH_ROWS}"

MALFORMED_BATCHES = f"""
SELECT *, {IS_NUMERIC} IS TRUE AS is_numeric, {HAS_SPACE} IS TRUE AS has_space, {HAS_WRONG_SUFFIX} IS TRUE AS wrong_ending
FROM {BATCH_ROWS} WHERE {IS_MALFORMED}
"""
MALFORMED_DUPLICATE_BATCHES = (
    f"SELECT * FROM {BATCH_ROWS} WHERE {IS_MALFORMED_DUPLICATE}"
)

MALFORMED_OPEN_EMPTY = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '1'"
)
MALFORMED_BLOCKED_STOCKED = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '2'"
)
MALFORMED_OPEN_STOCKED = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '3'"
)
WELLFORMED_BLOCKED_STOCKED = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '4'"
)
MULTIPLE_BATCHES = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '5'"
)
MISSING_CATEGORIES = f"SELECT {LISTING_COLUMNS_SQL}, stock_category FROM {FINDINGS} WHERE rule_code = '6'"
VALUATION_MISMATCH = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '7'"
)
DISALLOWED_CATEGORY = (
    f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '8'"
)
VALUATION_MISMATCH_WELLFORMED = (
    f"{VALUATION_MISMATCH} AND (NOT {IS_MALFORMED} OR {SLOT_KEY} IS NULL)"
)

"""DuckDB SQL for the individual audit steps."""

from stockaudit.queries.audit_sql import (
    ALLOW_LIST,
    ATTRIBUTE_COLUMNS_SQL,
    AUDIT_FINDINGS,
    AUDIT_REPORT_UNSCOPED,
    BATCH_ROWS,
    CATALOG,
    DEFAULT_SCOPE,
    FINDINGS,
    HAS_SPACE,
    IS_EMPTY,
    IS_MALFORMED,
    IS_NUMERIC,
    IS_STOCKED,
    IS_USABLE,
    LISTING_COLUMNS_SQL,
    SLOT_KEY,
)
from stockaudit.schemas import SLOT_COLUMNS, SLOT_AND_ID_COLUMNS

SLOT_AND_ID_COLUMNS_SQL = ", ".join(SLOT_AND_ID_COLUMNS)

SCAN_SCOPED = f"SELECT * FROM batch_stock WHERE {DEFAULT_SCOPE}"
READ_ALLOWED_CATEGORIES = f"""
SELECT *, (SELECT count(*) FROM batch_stock s WHERE s.sales_org = a.sales_org AND s.stock_category = a.stock_category)
    AS stock_rows
FROM {ALLOW_LIST} a
"""
READ_RULE_CATALOG = f"""
WITH found AS {FINDINGS}
SELECT *, (SELECT count(*) FROM found WHERE found.rule_code = c.rule_code) AS findings FROM {CATALOG} c
"""

PROJECT_ATTRIBUTES = f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM batch_stock"
FILTER_FLAG = "SELECT * FROM batch_stock WHERE deletion_flag = 'X'"
FILTER_ALL_ZERO = f"SELECT * FROM {BATCH_ROWS} WHERE {IS_EMPTY}"
FILTER_ANY_NONZERO = f"SELECT * FROM {BATCH_ROWS} WHERE {IS_STOCKED}"
FILTER_CONTAINS_SPACE = f"SELECT * FROM batch_stock WHERE {HAS_SPACE}"
FILTER_NUMERIC_IDS = f"SELECT * FROM batch_stock WHERE {IS_NUMERIC}"

TRIM_BLANKS = """
SELECT sales_org, stock_category, trim(sales_org, ' ') AS trimmed_sales_org,
    trim(stock_category, ' ') AS trimmed_stock_category
FROM batch_stock
"""
COMPOSITE_KEY = (
    f"SELECT {', '.join(SLOT_COLUMNS)}, {SLOT_KEY} AS slot_key FROM batch_stock"
)
CATEGORY_SUFFIX = f"SELECT {SLOT_AND_ID_COLUMNS_SQL}, stock_category[1] || stock_category[-1] AS demanded_ending FROM batch_stock"
FIXED_SUFFIX = (
    f"SELECT {SLOT_AND_ID_COLUMNS_SQL}, batch_id[-2:] AS id_ending FROM batch_stock"
)
SUFFIX_MISMATCH = f"""
SELECT {SLOT_AND_ID_COLUMNS_SQL}, valuation_type, NOT ends_with(grid_value, valuation_type) AS is_mismatch FROM batch_stock
"""

EXCLUDE_FLAGGED = f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {BATCH_ROWS} WHERE NOT {IS_MALFORMED} OR {SLOT_KEY} IS NULL"
DISTINCT_KEY_MEMBERS = (
    f"SELECT DISTINCT {SLOT_KEY} AS key, batch_id FROM batch_stock WHERE {IS_USABLE}"
)
DUPLICATE_KEYS = f"""
SELECT key, count(*) AS members FROM ({DISTINCT_KEY_MEMBERS}) WHERE key IS NOT NULL GROUP BY key HAVING members > 1
"""
ROWS_WITH_KEY = (
    f"SELECT * FROM batch_stock SEMI JOIN ({DUPLICATE_KEYS}) ON key = {SLOT_KEY}"
)

DISTINCT_COMBINATIONS = f"SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM batch_stock"
EXPAND_EXPECTED = f"SELECT DISTINCT * FROM ({DISTINCT_COMBINATIONS}) JOIN {ALLOW_LIST} USING (sales_org)"
MISSING_COMBINATIONS = f"""
SELECT * FROM ({EXPAND_EXPECTED})
ANTI JOIN batch_stock USING (material_id, sales_org, plant, grid_value, stock_category)
"""
ORPHAN_ROWS = f"SELECT * FROM batch_stock ANTI JOIN {ALLOW_LIST} USING (sales_org, stock_category)"

PAD_COLUMNS = f"SELECT {ATTRIBUTE_COLUMNS_SQL} FROM {FINDINGS} WHERE rule_code = '6'"
TAG_FINDINGS = f"{AUDIT_FINDINGS} WHERE rule_code = '7'"
UNION_DISTINCT = AUDIT_FINDINGS
JOIN_LABELS = f"SELECT * FROM ({AUDIT_FINDINGS}) JOIN {CATALOG} USING (rule_code)"
COUNT_FINDINGS = AUDIT_REPORT_UNSCOPED

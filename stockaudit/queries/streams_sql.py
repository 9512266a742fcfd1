"""DuckDB SQL queries for the expected output of each streaming job after it has processed all input."""

from stockaudit.queries.analysis_sql import POSTED_DAY
from stockaudit.queries.audit_sql import (
    ALLOW_LIST,
    ATTRIBUTE_COLUMNS_SQL,
    BUCKET_SUMS,
    DEFAULT_SCOPE,
    IS_MALFORMED,
    IS_USABLE,
    STOCK_WITH_POSTINGS,
    POSTINGS,
    SLOT_KEY,
    build_findings_sql,
    build_report_sql,
)
from stockaudit.queries.orders_sql import (
    FITS_TARGET_SCHEMA,
    LATEST_CHANGES,
    TARGET_COLUMNS_SQL,
    NEW_ORDERS,
)

STREAM_AUDIT_REPORT = build_report_sql(
    build_findings_sql(f"(FROM {STOCK_WITH_POSTINGS} WHERE {DEFAULT_SCOPE})")
)

STREAM_STOCK_BALANCES = f"""
SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS}, count(*) AS postings, max(posted_at) AS last_posted_at
FROM {POSTINGS} GROUP BY ALL
"""

STREAM_POSTING_CHECKS = f"""
SELECT {POSTED_DAY} AS posted_day, sales_org, count(*) AS postings, count(*) FILTER ({IS_MALFORMED}) AS malformed,
    count(*) FILTER (deletion_flag = 'X') AS blocked,
    count(*) FILTER (NOT ends_with(grid_value, valuation_type)) AS mismatched,
    count(*) FILTER (is_listed IS NULL) AS disallowed
FROM {POSTINGS} LEFT JOIN (SELECT DISTINCT *, true AS is_listed FROM {ALLOW_LIST}) USING (sales_org, stock_category)
GROUP BY 1, 2
"""

STREAM_MULTIPLE_BATCH_ALERTS = f"""
WITH sightings AS (
    SELECT {SLOT_KEY} AS slot_key, posting_id, received_at, batch_id
    FROM (FROM batch_stock UNION ALL BY NAME FROM stock_postings) WHERE {SLOT_KEY} IS NOT NULL AND {IS_USABLE}
),
firsts AS (
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY slot_key, batch_id ORDER BY received_at NULLS FIRST, posting_id) = 1
)
SELECT * FROM firsts
QUALIFY row_number() OVER (PARTITION BY slot_key ORDER BY received_at NULLS FIRST, posting_id) = 2
    AND posting_id IS NOT NULL
"""

STREAM_ORDER_LOAD = (
    f"SELECT {TARGET_COLUMNS_SQL} FROM {NEW_ORDERS} WHERE {FITS_TARGET_SCHEMA}"
)

STREAM_ORDER_UPSERT = f"""
SELECT order_id, change_id, created_on, sales_org, net_value::DECIMAL(13,2) AS net_value,
    change_kind = 'D' AS is_deleted
FROM {LATEST_CHANGES}
"""

"""DuckDB SQL for the individual steps of a guarded load."""

from stockaudit.queries.orders_sql import (
    FITS_TARGET_SCHEMA,
    HEADER_LOAD_STATUS,
    TARGET_COLUMNS_SQL,
    ORDER_COLUMNS_SQL,
)

CREATE_TABLE = f"SELECT {ORDER_COLUMNS_SQL} FROM order_extract"
READ_TABLE = "SELECT order_id, net_value FROM order_extract"
TRUNCATE_TABLE = "SELECT sales_org, count(*) AS rows_before, 0::BIGINT AS rows_after FROM order_extract GROUP BY 1"
APPEND_ROWS = (
    f"SELECT {TARGET_COLUMNS_SQL} FROM order_headers WHERE {FITS_TARGET_SCHEMA}"
)
TAKE_ROWS = (
    f"SELECT {ORDER_COLUMNS_SQL} FROM order_headers ORDER BY ALL NULLS FIRST LIMIT 10"
)
GUARDED_LOAD = f"SELECT * FROM {HEADER_LOAD_STATUS}"
FORMAT_COUNT = "SELECT sales_org, count(*) || ' Rows affected' AS out_message FROM order_headers GROUP BY 1"

GUARDED_LOAD_FAILURE = f"""
WITH offer AS (
    SELECT count(*) FILTER (NOT {FITS_TARGET_SCHEMA}) = 0 AS is_sound, IF(is_sound, count(*), 0) AS rows_affected
    FROM order_changes WHERE change_kind = 'I'
)
SELECT (SELECT count(*) FROM order_extract) + rows_affected AS target_rows,
    IF(is_sound, 'loaded', 'failed') AS outcome, rows_affected, IF(is_sound, NULL, 'VALUE_TOO_WIDE') AS error_code
FROM offer
"""

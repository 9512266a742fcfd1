"""DuckDB SQL for the expected output of the order loads.

The trial load has no statement because it loads ten arbitrary rows. Where the error message comes from
Spark, the statement returns every column except the message.
"""

ORDER_COLUMNS_SQL = "order_id, created_on, sales_org, net_value"
TARGET_COLUMNS_SQL = (
    "order_id, created_on, sales_org, TRY_CAST(net_value AS DECIMAL(13,2)) AS net_value"
)
OVERFLOW_CONDITIONS = {
    "order_id": "length(order_id) > 10",
    "created_on": "length(created_on) > 8",
    "sales_org": "length(sales_org) > 4",
    "net_value": "abs(net_value) >= 100000000000",
}
OVERFLOW_COLUMNS = (
    "concat_ws(',', "
    + ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in OVERFLOW_CONDITIONS.items()
    )
    + ")"
)
FITS_TARGET_SCHEMA = f"({OVERFLOW_COLUMNS} = '')"
OVERFLOW_COUNTS = ", ".join(
    f"nullif(count(*) FILTER ({condition}), 0) || ' in {name}'"
    for name, condition in OVERFLOW_CONDITIONS.items()
)
FAILURE_MESSAGE = f"left('VALUE_TOO_WIDE: values do not fit, ' || concat_ws(', ', {OVERFLOW_COUNTS}), 100)"
NEW_ORDERS = "(SELECT DISTINCT * FROM order_changes WHERE change_kind = 'I')"
USABLE_CHANGES = f"""(
    SELECT DISTINCT * FROM order_changes WHERE change_kind IN ('I', 'U', 'D') AND order_id IS NOT NULL AND {FITS_TARGET_SCHEMA}
)"""
LATEST_CHANGES = f"""(
    FROM {USABLE_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)"""
HEADER_LOAD_STATUS = f"""(
    SELECT IF(count(*) FILTER (NOT {FITS_TARGET_SCHEMA}) = 0, 'loaded', 'failed') AS outcome,
        IF(outcome = 'loaded', count(*), 0) AS rows_affected,
        IF(outcome = 'loaded', count(*) || ' Rows affected', {FAILURE_MESSAGE}) AS out_message
    FROM order_headers
)"""

ORDER_EXTRACT_FULL_RELOAD = f"""
SELECT {TARGET_COLUMNS_SQL}, out_message FROM order_headers JOIN {HEADER_LOAD_STATUS} ON outcome = 'loaded'
"""

ORDER_EXTRACT_APPEND = f"""
WITH status AS {HEADER_LOAD_STATUS}
SELECT {ORDER_COLUMNS_SQL}, rows_affected, out_message FROM order_extract JOIN status ON true
UNION ALL SELECT {TARGET_COLUMNS_SQL}, rows_affected, out_message FROM order_headers JOIN status ON outcome = 'loaded'
"""

EXTRACT_AFTER_ROLLBACK = f"SELECT {ORDER_COLUMNS_SQL}, 'failed' AS outcome, 0::BIGINT AS rows_affected FROM order_extract"

ORDER_EXTRACT_CATCH_UP = f"""
WITH lacking AS (FROM order_headers ANTI JOIN order_extract USING (order_id) WHERE order_id IS NOT NULL),
appended AS (SELECT {TARGET_COLUMNS_SQL} FROM lacking WHERE NOT EXISTS (FROM lacking WHERE NOT {FITS_TARGET_SCHEMA}))
SELECT *, (SELECT count(*) FROM appended) AS rows_affected
FROM (SELECT {ORDER_COLUMNS_SQL} FROM order_extract UNION ALL FROM appended)
"""

ORDER_EXTRACT_UPSERT = f"""
WITH latest AS {LATEST_CHANGES}
SELECT {ORDER_COLUMNS_SQL} FROM order_extract ANTI JOIN latest USING (order_id)
UNION ALL SELECT {TARGET_COLUMNS_SQL} FROM latest WHERE change_kind <> 'D'
"""

ORDER_EXTRACT_HISTORY = f"""
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id) AS place
    FROM {USABLE_CHANGES}
),
versions AS (
    SELECT {TARGET_COLUMNS_SQL}, change_id, changed_at AS valid_from, place FROM changes WHERE change_kind <> 'D'
    UNION ALL SELECT {ORDER_COLUMNS_SQL}, NULL, NULL, 0 FROM order_extract
)
SELECT v.* EXCLUDE (place), later.change_id AS ended_by, later.changed_at AS valid_to
FROM versions v LEFT JOIN changes later ON later.order_id = v.order_id AND later.place = v.place + 1
"""

READ_STORED_RESULT = f"""
WITH offered AS (FROM order_changes WHERE change_kind = 'I')
SELECT {ORDER_COLUMNS_SQL} FROM order_extract
UNION ALL SELECT {TARGET_COLUMNS_SQL} FROM offered ANTI JOIN (FROM offered WHERE NOT {FITS_TARGET_SCHEMA}) USING (delivered_on)
"""

ORDER_DELIVERY_LOADS = f"""
WITH offers AS (
    SELECT delivered_on, count(*) AS offered, sum(net_value) AS amount, bool_and({FITS_TARGET_SCHEMA}) AS is_sound,
        {FAILURE_MESSAGE} AS failure
    FROM order_changes WHERE change_kind = 'I' GROUP BY delivered_on
),
loads AS (
    SELECT delivered_on, coalesce(offered, 0) AS offered_rows, IF(NOT is_sound, 'failed', 'loaded') AS outcome,
        IF(is_sound, offered, 0) AS rows_affected, IF(is_sound, coalesce(amount, 0), 0) AS added, failure
    FROM (SELECT DISTINCT delivered_on FROM order_changes) LEFT JOIN offers USING (delivered_on)
)
SELECT delivered_on, offered_rows, outcome, rows_affected,
    ((SELECT count(*) FROM order_extract) + sum(rows_affected) OVER so_far)::BIGINT AS target_rows,
    ((SELECT coalesce(sum(net_value), 0) FROM order_extract) + sum(added) OVER so_far)::DECIMAL(33,2) AS target_value,
    IF(outcome = 'loaded', rows_affected || ' Rows affected', failure) AS out_message
FROM loads WINDOW so_far AS (ORDER BY delivered_on)
"""

ORDER_QUARANTINE_LOAD = f"""
SELECT change_id, {ORDER_COLUMNS_SQL}, {OVERFLOW_COLUMNS} AS faults, IF({FITS_TARGET_SCHEMA}, 'target', 'quarantine') AS destination FROM {NEW_ORDERS}
"""

ORDER_EXTRACT_RECONCILE = f"""
WITH source AS (SELECT struct_pack({ORDER_COLUMNS_SQL}) AS content, count(*) AS n FROM order_headers GROUP BY 1),
target AS (
    SELECT struct_pack(order_id, created_on, sales_org, net_value := net_value::DECIMAL(15,2)) AS content, count(*) AS n
    FROM order_extract GROUP BY 1
)
SELECT unnest(content), coalesce(source.n, 0) AS source_rows, coalesce(target.n, 0) AS target_rows,
    CASE WHEN target.n IS NULL THEN 'missing' WHEN source.n IS NULL THEN 'surplus' ELSE 'count' END AS difference
FROM source FULL JOIN target USING (content) WHERE source.n IS DISTINCT FROM target.n
"""

ORDER_EXTRACT_CONTROL_TOTALS = """
WITH source AS (
    SELECT [sales_org, created_on[:6]] AS cell, count(*) AS n, sum(net_value) AS v FROM order_headers GROUP BY 1
),
target AS (
    SELECT [sales_org, created_on[:6]] AS cell, count(*) AS n, sum(net_value) AS v FROM order_extract GROUP BY 1
)
SELECT cell[1] AS sales_org, cell[2] AS created_month,
    coalesce(source.n, 0) AS source_rows, coalesce(target.n, 0) AS target_rows,
    coalesce(source.v, 0)::DECIMAL(25,2) AS source_value, coalesce(target.v, 0)::DECIMAL(25,2) AS target_value,
    source_rows = target_rows AND source_value = target_value AS balanced
FROM source FULL JOIN target USING (cell)
"""

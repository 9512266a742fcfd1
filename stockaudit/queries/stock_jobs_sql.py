"""DuckDB SQL for the expected output of the stock jobs, each computed from scratch."""

from stockaudit.queries.audit_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    BATCH_ROWS,
    BUCKET_COLUMNS_SQL,
    BUCKET_SUMS,
    FINDINGS,
    STOCK_WITH_POSTINGS,
    POSTINGS,
    build_findings_sql,
    build_report_sql,
    build_null_safe_condition,
)
from stockaudit.schemas import ATTRIBUTES, BUCKETS

SCOPED_STOCK = "(FROM batch_stock WHERE material_type = scopes.scope_type AND sales_org = scopes.scope_org)"

AUDIT_REPORT_EVERY_SCOPE = f"""
SELECT report.*
FROM (SELECT DISTINCT material_type AS scope_type, sales_org AS scope_org FROM batch_stock) scopes
JOIN LATERAL ({build_report_sql(build_findings_sql(SCOPED_STOCK))}) report ON true
"""

AUDIT_REPORT_REFRESH = build_report_sql(build_findings_sql(STOCK_WITH_POSTINGS))

STOCK_AS_OF_RUN = f"""(
    SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL} FROM dated_rows WHERE received_in IS NULL OR received_in <= runs.run_month
)"""

FINDINGS_HISTORY = f"""
WITH dated_rows AS (
    SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL}, NULL::DATE AS received_in FROM batch_stock
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL}, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE
    FROM {POSTINGS}
),
runs AS (
    SELECT run_month, row_number() OVER (ORDER BY run_month NULLS FIRST) AS run_no
    FROM (SELECT received_in AS run_month FROM dated_rows UNION SELECT NULL)
),
seen AS (
    SELECT f.*, run_no, run_no - row_number() OVER (PARTITION BY {ATTRIBUTE_COLUMNS_SQL}, rule_code ORDER BY run_no) AS series
    FROM runs JOIN LATERAL {build_findings_sql(STOCK_AS_OF_RUN)} f ON true
),
spans AS (
    SELECT {ATTRIBUTE_COLUMNS_SQL}, rule_code, min(run_no) AS first_run, max(run_no) AS last_run
    FROM seen GROUP BY {ATTRIBUTE_COLUMNS_SQL}, rule_code, series
)
SELECT {ATTRIBUTE_COLUMNS_SQL}, rule_code, opened.run_month AS opened_in, closed.run_month AS closed_in
FROM spans JOIN runs opened ON opened.run_no = first_run LEFT JOIN runs closed ON closed.run_no = last_run + 1
"""

FINDINGS_BACKLOG = f"""
WITH history AS (SELECT rule_code, coalesce(opened_in, '-infinity') AS opened_in, closed_in FROM ({FINDINGS_HISTORY})),
changes AS (SELECT DISTINCT rule_code, unnest([opened_in, closed_in]) AS run FROM history)
SELECT rule_code, nullif(run, '-infinity') AS run_month,
    count(*) FILTER (opened_in = run) AS opened, count(*) FILTER (closed_in = run) AS closed,
    count(*) FILTER (opened_in <= run AND run < coalesce(closed_in, 'infinity')) AS still_open
FROM changes JOIN history USING (rule_code) WHERE run IS NOT NULL GROUP BY rule_code, run
"""

AUDITED_STOCK_PUBLISH = f"""
WITH broken AS (
    SELECT {ATTRIBUTE_COLUMNS_SQL}, string_agg(rule_code, ',' ORDER BY rule_code) AS codes
    FROM {FINDINGS} WHERE rule_code <> '6' GROUP BY {ATTRIBUTE_COLUMNS_SQL}
)
SELECT b.*, coalesce(codes, '') AS rule_codes, IF(codes IS NULL, 'clean', 'quarantine') AS destination
FROM {BATCH_ROWS} b LEFT JOIN broken f ON {build_null_safe_condition("b", "f", ATTRIBUTES)}
"""

PARSED_EXPORT_COLUMNS_SQL = ", ".join(
    f"IF(reject_reason IS NULL, nullif(fields[{field_index}], '\\N'), NULL)"
    f"::{'DECIMAL(13,3)' if name in BUCKETS else 'TEXT'} AS {name}"
    for field_index, name in enumerate([*ATTRIBUTES, *BUCKETS], start=1)
)

STOCK_EXPORT_INGEST = rf"""
WITH checked AS (
    SELECT line_id, file_name, string_split(raw_line, '|') AS fields,
        CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN len(fields) <> 26 THEN 'field_count'
            WHEN len([f FOR f IN fields[14:] IF f = '\N' OR regexp_full_match(f, '-?[0-9]{{1,10}}(\.[0-9]{{1,3}})?')])
                < 13 THEN 'quantity'
        END AS reject_reason
    FROM stock_export_lines
)
SELECT line_id, file_name, reject_reason, {PARSED_EXPORT_COLUMNS_SQL} FROM checked
"""

STOCK_EXPORT_AUDIT = build_report_sql(
    build_findings_sql(f"(FROM ({STOCK_EXPORT_INGEST}) WHERE reject_reason IS NULL)")
)

STOCK_BALANCE_MERGE = f"""
SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS}, count(posting_id) AS postings,
    CASE count(posting_id) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'untouched' ELSE 'updated' END AS merge_action
FROM (FROM batch_stock UNION ALL BY NAME FROM {POSTINGS}) GROUP BY {ATTRIBUTE_COLUMNS_SQL}
"""

BLOCK_EMPTY_MALFORMED = f"""
SELECT s.* REPLACE (IF(rule_code IS NULL, s.deletion_flag, 'X') AS deletion_flag), rule_code IS NOT NULL AS was_updated
FROM batch_stock s LEFT JOIN (FROM {FINDINGS} WHERE rule_code = '1') f ON {build_null_safe_condition("s", "f", ATTRIBUTES)}
"""

"""DuckDB reference SQL for the analyses. Id suggestions are omitted because DuckDB measures edit distance in bytes."""

from stockaudit.queries.audit_sql import (
    ALLOW_LIST,
    ATTRIBUTE_COLUMNS_SQL,
    AUDIT_REPORT_UNSCOPED,
    BATCH_ROWS,
    BUCKET_COLUMNS_SQL,
    BUCKET_SUMS,
    CATALOG,
    FINDINGS,
    HAS_SPACE,
    IS_MALFORMED,
    IS_NUMERIC,
    IS_STOCKED,
    IS_USABLE,
    LISTING_COLUMNS_SQL,
    STOCK_WITH_POSTINGS,
    POSTINGS,
    SLOT_KEY,
    HAS_WRONG_SUFFIX,
    build_findings_sql,
    build_null_safe_condition,
)
from stockaudit.schemas import ATTRIBUTES, BUCKETS, SLOT_COLUMNS

SLOT_COLUMNS_SQL = ", ".join(SLOT_COLUMNS)
POSTED_DAY = "make_timestamp(epoch_us(posted_at))::DATE"

FINDINGS_SUBTOTALS = f"""
SELECT grouping(material_type, sales_org, rule_label)::INT AS total_level, material_type, sales_org, rule_label,
    sum(finding_count)::BIGINT AS findings, count(DISTINCT material_id) AS materials
FROM ({AUDIT_REPORT_UNSCOPED})
GROUP BY CUBE (material_type, sales_org, rule_label) HAVING count(*) > 0
"""

PLANT_SCORECARD = f"""
WITH findings AS {FINDINGS},
counted AS (
    SELECT sales_org, plant, 'row' AS kind FROM {BATCH_ROWS}
    UNION ALL SELECT sales_org, plant, 'flagged' FROM (
        SELECT DISTINCT {ATTRIBUTE_COLUMNS_SQL} FROM findings WHERE rule_code <> '6'
    )
    UNION ALL SELECT sales_org, plant, 'missing' FROM findings WHERE rule_code = '6'
)
SELECT sales_org, plant, count(*) FILTER (kind = 'row') AS batch_rows,
    count(*) FILTER (kind = 'flagged') AS flagged_rows, count(*) FILTER (kind = 'missing') AS missing_rows,
    (batch_rows - flagged_rows) / batch_rows AS clean_share
FROM counted GROUP BY sales_org, plant
"""

STOCK_HELD_BY_FINDINGS = f"""
WITH held AS (
    SELECT rule_code, b.sales_org, {BUCKET_COLUMNS_SQL}
    FROM {FINDINGS} f JOIN {BATCH_ROWS} b ON {build_null_safe_condition("f", "b", ATTRIBUTES)} WHERE rule_code <> '6'
)
SELECT rule_code, sales_org, bucket_name, count(*) AS batch_rows,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::DECIMAL(33,3) AS positive_qty,
    coalesce(sum(quantity) FILTER (quantity < 0), 0)::DECIMAL(33,3) AS negative_qty
FROM held UNPIVOT (quantity FOR bucket_name IN ({BUCKET_COLUMNS_SQL})) WHERE quantity <> 0 GROUP BY ALL
"""

RULE_OVERLAP = f"""
WITH broken AS (SELECT list(rule_code) AS codes FROM {FINDINGS} WHERE rule_code <> '6' GROUP BY {ATTRIBUTE_COLUMNS_SQL}),
rules AS (SELECT unnest(['1', '2', '3', '4', '5', '7', '8']) AS code),
pairs AS (
    SELECT a.code AS rule_a, b.code AS rule_b,
        (SELECT count(*) FROM broken WHERE list_contains(codes, a.code)) AS rows_a,
        (SELECT count(*) FROM broken WHERE list_contains(codes, b.code)) AS rows_b,
        (SELECT count(*) FROM broken WHERE list_has_all(codes, [a.code, b.code])) AS rows_both
    FROM rules a JOIN rules b ON a.code < b.code
)
SELECT *, rows_both / nullif(rows_a + rows_b - rows_both, 0) AS overlap_share FROM pairs
"""

WORST_MATERIALS = f"""
SELECT sales_org, (row_number() OVER (PARTITION BY sales_org ORDER BY count(*) DESC, material_id))::INT AS place_no,
    material_id, count(*) AS findings, string_agg(DISTINCT rule_code, ',' ORDER BY rule_code) AS rule_codes
FROM {FINDINGS} WHERE material_id IS NOT NULL GROUP BY sales_org, material_id QUALIFY place_no <= 20
"""

FINDINGS_DELTA = f"""
WITH earlier AS {FINDINGS}, later AS {build_findings_sql(STOCK_WITH_POSTINGS)}
SELECT *, 'new' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'resolved' FROM (FROM earlier EXCEPT FROM later)
"""

IS_DECIMAL = (
    r"regexp_full_match(batch_id, '[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?([Ee][+-]?[0-9]+)?')"
)

NUMERIC_TEST_IMPACT = f"""
WITH earlier AS {FINDINGS}, later AS {build_findings_sql(malformed=f"{IS_DECIMAL} OR {HAS_SPACE} OR {HAS_WRONG_SUFFIX}")}
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

CATEGORY_COVERAGE = f"""
WITH findings AS {FINDINGS},
entries AS (
    SELECT e.*,
        (SELECT count(*) FROM (SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM batch_stock) l WHERE l.sales_org = e.sales_org)
            AS expected_rows,
        (SELECT count(*) FROM findings f
            WHERE rule_code = '6' AND {build_null_safe_condition("f", "e", ["sales_org", "stock_category"])}) AS missing_rows
    FROM (SELECT sales_org, stock_category, count(*) AS listed_rows FROM {ALLOW_LIST} GROUP BY ALL) e
)
SELECT *, (expected_rows - missing_rows) / nullif(expected_rows, 0) AS coverage FROM entries
"""

ALLOW_LIST_IMPACT = f"""
WITH pairs AS (
    SELECT sales_org, stock_category, count(*) AS findings_removed FROM {FINDINGS}
    WHERE rule_code = '8' AND sales_org = trim(sales_org, ' ') AND stock_category = trim(stock_category, ' ')
    GROUP BY ALL
),
gained AS (
    SELECT sales_org, stock_category, count(*) AS gain
    FROM (SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM batch_stock) JOIN pairs USING (sales_org)
    ANTI JOIN batch_stock USING (material_id, sales_org, grid_value, stock_category)
    GROUP BY ALL
)
SELECT pairs.*, coalesce(gain, 0) AS findings_added, findings_added - findings_removed AS net_change
FROM pairs LEFT JOIN gained USING (sales_org, stock_category)
"""

RULE_CATALOG_CHECK = f"""
WITH found AS {FINDINGS}, listed AS {CATALOG},
codes AS (SELECT rule_code FROM listed UNION SELECT unnest(range(1, 9))::VARCHAR),
counts AS (
    SELECT rule_code,
        (SELECT count(*) FROM listed l WHERE l.rule_code IS NOT DISTINCT FROM c.rule_code) AS catalog_rows,
        (SELECT count(DISTINCT rule_label) FROM listed l WHERE l.rule_code IS NOT DISTINCT FROM c.rule_code)
            AS distinct_labels,
        (SELECT count(*) FROM found f WHERE f.rule_code = c.rule_code) AS findings
    FROM codes c
)
SELECT *, findings * catalog_rows AS reported,
    CASE WHEN regexp_full_match(rule_code, '[1-8]') IS NOT TRUE THEN 'unused'
        WHEN catalog_rows = 0 THEN 'missing' WHEN catalog_rows > 1 THEN 'multiplied' ELSE 'ok' END AS verdict
FROM counts
"""

STOCK_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS stock_rows, count(*) - count({name}) AS null_rows,
    count(*) FILTER ({name} = '') AS empty_rows, count(*) FILTER ({name} <> trim({name}, ' ')) AS padded_rows,
    count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length,
    (SELECT {name} FROM batch_stock WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM batch_stock GROUP BY {name})) AS top_rows
FROM batch_stock
""" for name in ATTRIBUTES)

BATCH_ID_SHAPES = f"""
SELECT batch_id.regexp_replace('[^0-9A-Za-z ]', '?', 'g').regexp_replace('[0-9]', '9', 'g')
        .regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g').replace(' ', '_') AS id_shape,
    count(*) AS batch_rows, count(*) FILTER ({IS_MALFORMED}) AS malformed_rows,
    count(DISTINCT batch_id) AS distinct_ids, min(batch_id) AS example_id
FROM {BATCH_ROWS} GROUP BY 1
"""

UNDECIDED_BATCH_ROWS = f"""
SELECT {ATTRIBUTE_COLUMNS_SQL}, deletion_flag IS NULL AS flag_unknown,
    ({" + ".join(BUCKETS)}) IS NULL AND {IS_STOCKED} IS NOT TRUE AS stock_unknown,
    batch_id IS NULL OR (stock_category IS NULL AND NOT ({IS_NUMERIC} OR {HAS_SPACE})) AS form_unknown,
    {SLOT_KEY} IS NULL AS slot_unknown, (grid_value || valuation_type) IS NULL AS valuation_unknown
FROM {BATCH_ROWS} WHERE flag_unknown OR stock_unknown OR form_unknown OR slot_unknown OR valuation_unknown
"""

CREATOR_ERROR_RANKING = f"""
WITH creators AS (
    SELECT sales_org, created_by, count(DISTINCT [material_id, batch_id]) AS batches,
        count(DISTINCT [material_id, batch_id]) FILTER ({IS_MALFORMED}) AS malformed_batches
    FROM batch_stock GROUP BY sales_org, created_by
)
SELECT *, malformed_batches / batches AS malformed_share,
    (rank() OVER (PARTITION BY sales_org ORDER BY malformed_batches DESC))::INT AS error_rank
FROM creators
"""

MALFORMED_MONTHLY_TREND = f"""
WITH months AS (
    SELECT sales_org,
        CASE WHEN regexp_full_match(created_on, '[0-9]{{8}}') AND created_on >= '1900'
            THEN date_trunc('month', try_strptime(created_on, '%Y%m%d'))::DATE END AS created_month,
        count(*) AS batch_rows, count(*) FILTER ({IS_MALFORMED}) AS malformed_rows
    FROM {BATCH_ROWS} GROUP BY 1, 2
)
SELECT *, malformed_rows / batch_rows AS malformed_share,
    (SELECT sum(e.malformed_rows)::BIGINT FROM months e
        WHERE e.sales_org IS NOT DISTINCT FROM m.sales_org AND e.created_month <= m.created_month) AS malformed_to_date
FROM months m
"""

MALFORMED_HOTSPOTS = f"""
WITH tested AS (SELECT *, {IS_MALFORMED} AS is_bad FROM {BATCH_ROWS}),
patterns AS (
    SELECT material_type, plant, stock_category, created_by, storage_location,
        count(*) AS batch_rows, count(*) FILTER (is_bad) AS malformed_rows,
        5 - bit_count(grouping(material_type, plant, stock_category, created_by, storage_location)) AS set_columns,
        (SELECT count(*) FROM tested) AS all_rows, (SELECT count(*) FROM tested WHERE is_bad) AS all_bad
    FROM tested GROUP BY CUBE (material_type, plant, stock_category, created_by, storage_location)
)
SELECT * EXCLUDE (set_columns, all_rows, all_bad), (malformed_rows / batch_rows) / (all_bad / all_rows) AS lift
FROM patterns
WHERE set_columns BETWEEN 1 AND 3
    AND list_count([material_type, plant, stock_category, created_by, storage_location]) = set_columns
    AND all_bad > 0 AND malformed_rows * 100 >= all_bad AND malformed_rows * all_rows >= 2 * all_bad * batch_rows
"""

MULTIPLE_BATCHES_BY_SLOT = f"""
SELECT {SLOT_COLUMNS_SQL}, count(DISTINCT [batch_id]) FILTER ({IS_USABLE}) AS usable_ids, count(*) AS batch_rows
FROM {BATCH_ROWS} WHERE {SLOT_KEY} IS NOT NULL GROUP BY {SLOT_COLUMNS_SQL} HAVING usable_ids > 1
"""

SLOT_KEY_COLLISIONS = f"""
SELECT {SLOT_KEY} AS slot_key, {SLOT_COLUMNS_SQL}, count(*) OVER (PARTITION BY {SLOT_KEY}) AS slots_sharing
FROM (SELECT DISTINCT {SLOT_COLUMNS_SQL} FROM batch_stock) WHERE {SLOT_KEY} IS NOT NULL QUALIFY slots_sharing > 1
"""

SLOT_SURVIVORS = f"""
WITH ids AS (
    SELECT {SLOT_COLUMNS_SQL}, batch_id, count(*) FILTER ({IS_STOCKED}) AS stocked_rows
    FROM {BATCH_ROWS} WHERE ({SLOT_KEY} || batch_id) IS NOT NULL AND {IS_USABLE} GROUP BY {SLOT_COLUMNS_SQL}, batch_id
)
SELECT *, first_value(batch_id) OVER (PARTITION BY {SLOT_COLUMNS_SQL} ORDER BY stocked_rows DESC, batch_id) AS keep_batch_id
FROM ids QUALIFY count(*) OVER (PARTITION BY {SLOT_COLUMNS_SQL}) > 1
"""

LINKED_SLOT_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT material_id, batch_id, [grid_value, stock_category] AS slot
    FROM batch_stock WHERE {SLOT_KEY} IS NOT NULL
),
links AS (
    SELECT DISTINCT material_id, a.slot, b.slot AS other FROM members a JOIN members b USING (material_id, batch_id)
),
reach AS (
    SELECT material_id, slot, slot AS other FROM members
    UNION SELECT r.material_id, r.slot, l.other
    FROM reach r JOIN links l ON l.material_id = r.material_id AND l.slot = r.other
)
SELECT material_id, slot[1] AS grid_value, slot[2] AS stock_category,
    min(other)[1] AS group_grid_value, min(other)[2] AS group_stock_category, count(*) AS group_slots
FROM reach GROUP BY material_id, slot
"""

BLOCKED_STOCK_DAILY = f"""
WITH dated AS (SELECT *, {POSTED_DAY} AS day FROM {POSTINGS} WHERE posted_at IS NOT NULL),
days AS (SELECT DISTINCT day AS posted_day FROM dated),
moves AS (
    SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL}, DATE '-infinity' AS day FROM batch_stock WHERE deletion_flag = 'X'
    UNION ALL SELECT {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_COLUMNS_SQL}, day FROM dated WHERE deletion_flag = 'X'
),
balances AS (
    SELECT posted_day, is_end, {ATTRIBUTE_COLUMNS_SQL}, {BUCKET_SUMS}
    FROM (SELECT posted_day, unnest([false, true]) AS is_end FROM days) JOIN moves ON day < posted_day + is_end::INT
    GROUP BY ALL
),
stocked AS (
    SELECT posted_day, bool_or(NOT is_end) AS at_start, bool_or(is_end) AS at_end
    FROM balances WHERE {IS_STOCKED} GROUP BY posted_day, {ATTRIBUTE_COLUMNS_SQL}
)
SELECT posted_day, count(*) FILTER (at_end) AS stocked_rows,
    count(*) FILTER (at_end AND NOT at_start) AS newly_stocked, count(*) FILTER (at_start AND NOT at_end) AS cleared
FROM days LEFT JOIN stocked USING (posted_day) GROUP BY posted_day
"""

BLOCKED_STOCK_TRACE = """
WITH RECURSIVE reached(material_id, batch_id, hops, origin_batch_id) USING KEY (material_id, batch_id) AS (
    SELECT DISTINCT material_id, batch_id, 0, batch_id FROM batch_stock
    WHERE deletion_flag = 'X' AND material_id IS NOT NULL AND batch_id IS NOT NULL
    UNION ALL
    SELECT p.material_id, p.batch_id, min(r.hops) + 1, min(r.origin_batch_id)
    FROM reached r JOIN stock_postings p ON p.material_id = r.material_id AND p.source_batch_id = r.batch_id
    ANTI JOIN recurring.reached seen ON seen.material_id = p.material_id AND seen.batch_id = p.batch_id
    WHERE p.batch_id IS NOT NULL GROUP BY p.material_id, p.batch_id
)
SELECT * FROM reached WHERE hops > 0
"""

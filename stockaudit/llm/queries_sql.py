"""DuckDB SQL reference implementations of selected training-data queries, without the operators' optimizations."""

from string import ascii_lowercase, ascii_uppercase

LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, {WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT source, target FROM pairs JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_VERDICTS = f"""
WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT *, regexp_extract_all(text, {WORD_PATTERN}) AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {WORD_PATTERN})] AS lines
    FROM texts
),
triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step) GROUP BY ALL
),
judged AS (
    SELECT doc_id, source, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(
            ',', IF(n_words < 50, 'too_short', NULL), IF(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            IF(10 * n_symbols > n_words, 'symbols', NULL), IF(2 * n_dup_lines > len(lines), 'repeated_lines', NULL)
        ) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules <> '') AS failed FROM judged WHERE source NOT NULL GROUP BY ALL
),
prior AS (
    SELECT avg(failed / n) AS mean, (var_pop(failed / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS rho,
        IF(rho > 0, least(greatest(1 / rho - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
verdicts AS (
    SELECT source, (failed + mean * strength) / (n + strength) AS host_rate,
        host_rate - 2 * sqrt(host_rate * (1 - host_rate) / (n + strength + 1)) > greatest(0.75, mean) AS blocked
    FROM hosts, prior
)
SELECT judged.* EXCLUDE (source, failed_rules), failed_rules = '' AND blocked IS NOT TRUE AS kept, failed_rules,
    host_rate, blocked IS TRUE AS host_blocked
FROM judged LEFT JOIN verdicts USING (source)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, {ALPHANUMERIC_WORD_PATTERN}) AS words,
        least(len(words), 13) AS size
    FROM benchmark
),
texts AS (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, {ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents),
item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
text_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(start, start + size)) AS word FROM text_windows NATURAL JOIN item_windows)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

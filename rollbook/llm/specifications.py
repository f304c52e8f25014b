"""DuckDB reference queries that tests use to cross-check the corpus jobs. No job runs them."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, serial, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS serial FROM texts)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT DISTINCT coalesce(id::VARCHAR, '') AS item, run FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
), tried AS (
    SELECT id, place, run[:width] AS run FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + len(run))) AS word FROM tried JOIN windows USING (run)
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four in base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) % 32 + 1]
        FOR place IN range(32)], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

"""Brute-force DuckDB SQL versions of the exact corpus jobs, used as references in tests."""

CONTAINED_BENCHMARK_ITEMS = r"""
    WITH worded AS (
        SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
              UNION ALL SELECT 'item', item_id, text FROM benchmark)
    ), shingles AS (
        SELECT DISTINCT kind, id,
               unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)])
                   AS shingle
        FROM worded
    ), items AS (
        SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
        FROM shingles WHERE kind = 'item'
    )
    SELECT id AS doc_id, item_id, item_shingles, count(*) AS shared,
           count(*) / item_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE kind = 'document'
    GROUP BY id, item_id, item_shingles
    HAVING 5 * count(*) >= 4 * item_shingles
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
               unhex(sha1(coalesce(html, '')))::bit::text AS bits,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(
               ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::int + 1]
                FOR n IN range(1, 160, 5)], '') AS payload_digest,
           if(page_id = original, 'response', 'revisit') AS record_type,
           nullif(original, page_id) AS refers_to
    FROM payloads
"""

"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM texts
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.size + b.size AS is_copy
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(first_copy, doc_id) AS class_id
FROM sets
JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other_id) AS first_copy FROM links WHERE is_copy GROUP BY doc_id)
    USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

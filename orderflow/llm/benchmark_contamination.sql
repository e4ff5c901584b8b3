-- Exact containment of every benchmark item in every document, by a plain join on shingles. For DuckDB.
WITH texts AS (
    SELECT DISTINCT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, md5(text) AS digest, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, digest,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, len(words) - 3)]) AS shingle
    FROM split
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, digest) AS size FROM shingles WHERE is_item
), pairs AS (
    SELECT doc.id, doc.digest, count(*) / items.size AS containment
    FROM shingles AS doc JOIN items USING (shingle)
    WHERE NOT doc.is_item
    GROUP BY doc.id, doc.digest, items.id, items.digest, items.size
), found AS (
    SELECT id, digest, count(*) AS n, max(containment) AS best FROM pairs WHERE containment >= 0.8 GROUP BY id, digest
)
SELECT doc_id, n IS NOT NULL AS contaminated, coalesce(n, 0) AS n_items, coalesce(best, 0) AS containment
FROM documents LEFT JOIN found ON doc_id IS NOT DISTINCT FROM id AND md5(text) = digest

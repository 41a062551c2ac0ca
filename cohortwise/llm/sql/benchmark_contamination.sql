WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, number, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), ahead AS (
    SELECT is_item, id, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), item_windows AS (
    SELECT id AS item_id, words FROM ahead WHERE is_item AND (place = 1 OR len(words) = 10)
), document_windows AS (
    SELECT id, place, words[:width] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(words))) AS hit
    FROM document_windows JOIN item_windows USING (words)
), found AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item

WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
    FROM phrases doc JOIN phrases item ON doc.phrase = item.phrase AND item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item

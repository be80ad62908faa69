-- In DuckDB's dialect: every window of every item, joined to the runs of as many words in every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
items AS (SELECT item_id, words, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split JOIN (SELECT DISTINCT width FROM items) ON NOT is_item AND len(words) >= width
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE NOT is_item

WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT is_item, id, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
        || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS shingle
    FROM placed WINDOW w AS (PARTITION BY is_item, id ORDER BY place)
    QUALIFY shingle IS NOT NULL
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING share >= 0.8
)
SELECT doc_id,
    count(share) > 0 AS contaminated,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id

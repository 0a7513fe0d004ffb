-- A word is hit if it lies in ten consecutive words of a benchmark item, or in all of a shorter one. Ids are unique.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
), wanted AS (
    SELECT item_id, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place FROM items)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), phrases AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM placed)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN wanted USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

-- uses: read_pages
WITH RECURSIVE starts AS (
    SELECT DISTINCT ON (request_id) * FROM read_pages WHERE is_first ORDER BY fetched_at DESC, page_id DESC
), winners AS (
    SELECT DISTINCT ON (request_id, url) * FROM read_pages ORDER BY fetched_at DESC, page_id DESC
), trail(request_id, seen, total, link, sound, looped) AS (
    SELECT request_id, [page_id], len(entries), link, sound, false FROM starts
    UNION ALL
    SELECT t.request_id, list_append(seen, page_id), total + len(entries), w.link, w.sound,
           list_contains(seen, page_id)
    FROM trail t JOIN winners w ON w.request_id = t.request_id AND w.url = t.link
    WHERE t.sound AND NOT looped
), ends AS (
    SELECT DISTINCT ON (request_id) * FROM trail ORDER BY len(seen) DESC
)
SELECT request_id,
       CASE WHEN looped THEN 'loop' WHEN NOT sound THEN 'bad_page'
            WHEN seen IS NULL OR link IS NOT NULL THEN 'missing_page'
            WHEN total = 0 THEN 'empty' ELSE 'written' END AS outcome,
       if(outcome IN ('empty', 'written'), len(seen), NULL) AS page_count,
       if(outcome IN ('empty', 'written'), total, NULL) AS row_count
FROM (SELECT DISTINCT request_id FROM api_pages) LEFT JOIN ends USING (request_id)

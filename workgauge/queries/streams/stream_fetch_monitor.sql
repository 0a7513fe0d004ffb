-- uses: read_pages
SELECT table_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS page_count,
       count(*) FILTER (is_first) AS first_pages, count(*) - count(entries) AS unreadable_pages,
       coalesce(sum(len(entries)), 0)::BIGINT AS entry_count, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM read_pages GROUP BY ALL

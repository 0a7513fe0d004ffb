-- uses: read_pages, fetch_snapshots, dataset_layouts
WITH RECURSIVE last_attempts AS (
    SELECT DISTINCT ON (request_id, url) * FROM read_pages ORDER BY fetched_at DESC, page_id DESC
), chain(request_id, market_id, table_id, entries, link) AS (
    SELECT request_id, market_id, table_id, entries, link
    FROM (SELECT DISTINCT ON (request_id) * FROM read_pages WHERE is_first ORDER BY fetched_at DESC, page_id DESC)
    JOIN fetch_snapshots USING (request_id) WHERE outcome = 'written' AND resource_name = 'TypedDataSet'
    UNION ALL
    SELECT c.request_id, c.market_id, c.table_id, a.entries, a.link
    FROM chain c JOIN last_attempts a ON a.request_id = c.request_id AND a.url = c.link
), described AS (
    SELECT request_id, market_id, table_id, coalesce(array_to_string(codes, '|'), '') AS total,
           coalesce(array_to_string(
               [if(json_type(entry, name) = 'VARCHAR', json_extract_string(entry, name), '') FOR name IN dimensions],
               '|'
           ), '') AS dimension_codes,
           if(regexp_full_match(entry ->> 'Periods', '[0-9]{4}(MM(0[1-9]|1[0-2])|KW0[1-4]|JJ00)')
              AND (entry ->> 'Periods') >= '0001', entry ->> 'Periods', NULL) AS period_key,
           len([field FOR field IN [first_field, second_field] IF field IS NOT NULL
                AND coalesce(json_type(entry, field), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS lacking
    FROM (SELECT *, unnest(entries) AS entry FROM chain) JOIN dataset_layouts ON table_id = source_id
), series AS (
    SELECT request_id, dimension_codes,
           CASE period_key[5:6] WHEN 'MM' THEN 'month' WHEN 'KW' THEN 'quarter' WHEN 'JJ' THEN 'year'
                ELSE 'invalid' END AS frequency,
           market_id, table_id,
           CASE WHEN dimension_codes = total THEN 'total'
                WHEN replace(dimension_codes, ' ', '') = replace(total, ' ', '') THEN 'near_total'
                ELSE 'breakdown' END AS series_kind,
           count(*) AS observations, sum(lacking)::BIGINT AS missing_values,
           min(period_key) AS first_period, max(period_key) AS last_period,
           nullif(count(DISTINCT period_key), 0) AS distinct_periods
    FROM described GROUP BY ALL
)
SELECT *, (last_period[:4]::INT - first_period[:4]::INT)
              * CASE frequency WHEN 'month' THEN 12 WHEN 'quarter' THEN 4 ELSE 1 END
              + last_period[7:]::INT - first_period[7:]::INT + 1 - distinct_periods AS missing_periods
FROM series

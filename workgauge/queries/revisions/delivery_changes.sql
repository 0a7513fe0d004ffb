WITH figures AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc) AS n FROM cpi_monthly
), times AS (
    SELECT DISTINCT market_id, n, retrieved_at_utc FROM figures
), compared AS (
    SELECT market_id, n, period,
           CASE WHEN a.status IS NULL THEN 'added' WHEN b.status IS NULL THEN 'removed'
                WHEN a.cpi_index_2025 IS DISTINCT FROM b.cpi_index_2025
                  OR a.cpi_inflation_yoy_pct IS DISTINCT FROM b.cpi_inflation_yoy_pct THEN 'revised'
                WHEN a.status != b.status THEN 'status_changed' END AS change_type,
           a.cpi_index_2025 AS old_index, b.cpi_index_2025 AS new_index,
           a.cpi_inflation_yoy_pct AS old_inflation_pct, b.cpi_inflation_yoy_pct AS new_inflation_pct,
           a.status AS old_status, b.status AS new_status
    FROM (SELECT * REPLACE (n + 1 AS n) FROM figures) a FULL JOIN figures b USING (market_id, n, period)
)
SELECT c.market_id, newer.retrieved_at_utc, period, older.retrieved_at_utc AS previous_retrieved_at_utc,
       c.* EXCLUDE (market_id, n, period)
FROM compared c
JOIN times newer ON newer.market_id = c.market_id AND newer.n = c.n
JOIN times older ON older.market_id = c.market_id AND older.n = c.n - 1
WHERE change_type IS NOT NULL

-- uses: delivered_dates
SELECT *, period_count - lag(period_count) OVER in_time AS period_count_change,
       lead(retrieved_at_utc) OVER in_time IS NULL AS is_latest
FROM (
    SELECT dataset, market_id, retrieved_at_utc, count(*) AS row_count, count(DISTINCT day) AS period_count,
           min(day) AS first_period, max(day) AS last_period
    FROM delivered_dates GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY dataset, market_id ORDER BY retrieved_at_utc)

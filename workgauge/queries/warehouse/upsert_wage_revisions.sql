SELECT *, min(retrieved_at_utc) OVER (PARTITION BY market_id, period) AS first_retrieved_at_utc
FROM wages_monthly
QUALIFY row_number() OVER (PARTITION BY market_id, period ORDER BY retrieved_at_utc DESC) = 1

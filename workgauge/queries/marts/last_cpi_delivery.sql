SELECT * FROM cpi_monthly
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1

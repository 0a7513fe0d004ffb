WITH w AS (
    SELECT DISTINCT market_id, period, round(hourly_cao_wage_yoy_pct * 1e4) AS units FROM wages_monthly
    WHERE retrieved_at_utc < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1
), c AS (
    SELECT DISTINCT market_id, period, round(cpi_inflation_yoy_pct * 1e4) AS units FROM cpi_monthly
    WHERE retrieved_at_utc < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1
)
SELECT market_id, period,
       if(c.units > -1e6, round((w.units - c.units) * 1e6 / (1e6 + c.units)), NULL) AS stored_units
FROM w JOIN c USING (market_id, period)
WHERE w.units IS NOT NULL

-- uses: fct_wages_prices
WITH months AS (
    SELECT market_id, period, real_wage_growth_pct AS g FROM fct_wages_prices WHERE day(period) = 1
), ends AS (
    SELECT a.market_id, a.period AS end_period, b.g IS NOT NULL AS recovered
    FROM months a LEFT JOIN months b ON a.market_id = b.market_id AND b.period = a.period + INTERVAL 1 MONTH
    WHERE a.g < 0 AND (b.g < 0) IS NOT TRUE
)
SELECT m.market_id, min(period) AS start_period, end_period, count(*) AS month_count, min(g) AS trough_pct,
       first(period ORDER BY g, period) AS trough_period, recovered
FROM months m ASOF JOIN ends e ON m.market_id = e.market_id AND period <= end_period
WHERE g < 0 GROUP BY ALL

-- uses: fct_wages_prices
WITH spanned AS (
    SELECT market_id,
           unnest(generate_series(date_trunc('month', min(period)), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM fct_wages_prices GROUP BY market_id
)
SELECT market_id, period,
       CASE WHEN w.status IS NULL THEN 'no_wage_row' WHEN hourly_cao_wage_yoy_pct IS NULL THEN 'no_wage_growth'
            WHEN c.status IS NULL THEN 'no_cpi_row' END AS reason
FROM spanned
LEFT JOIN current_wages w USING (market_id, period)
LEFT JOIN current_cpi c USING (market_id, period)
WHERE reason IS NOT NULL

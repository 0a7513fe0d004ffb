-- uses: fct_wages_prices, stored_real_growth
SELECT market_id, period, stored_units / 1e4 + 0 AS stored_pct, real_wage_growth_pct AS recomputed_pct
FROM (
    SELECT *, round(hourly_cao_wage_yoy_pct * 1e4) AS w, round(cpi_inflation_yoy_pct * 1e4) AS i
    FROM fct_wages_prices
) JOIN stored_real_growth USING (market_id, period)
WHERE i > -1e6 AND abs(stored_units - (w - i) * 1e6 / (1e6 + i)) > 1

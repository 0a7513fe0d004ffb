-- uses: current_unemployment, current_wages, current_cpi, fct_wages_prices
SELECT market_id, period, year(period) AS calendar_year, month(period) AS month_number,
       quarter(period) AS calendar_quarter, u.source_period AS unemployment_source_period,
       unemployed_thousands, unemployment_rate_pct, w.source_period AS wage_source_period,
       w.hourly_cao_wage_index_2020, w.hourly_cao_wage_yoy_pct, c.source_period AS cpi_source_period,
       c.cpi_index_2025, c.cpi_inflation_yoy_pct, real_wage_growth_pct,
       (w.is_provisional OR c.is_provisional) IS TRUE AS is_provisional
FROM current_unemployment u
LEFT JOIN current_wages w USING (market_id, period)
LEFT JOIN current_cpi c USING (market_id, period)
LEFT JOIN fct_wages_prices USING (market_id, period)
WHERE day(period) = 1

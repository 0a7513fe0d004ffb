-- uses: dim_month, fct_wages_prices
SELECT market_id, period, calendar_year, month_number, calendar_quarter, year_month,
       unemployed_thousands, unemployment_rate_pct, w.hourly_cao_wage_yoy_pct, c.cpi_inflation_yoy_pct,
       real_wage_growth_pct, u.retrieved_at_utc NOTNULL AS has_unemployment,
       w.hourly_cao_wage_yoy_pct NOTNULL AS has_wage_growth, c.cpi_inflation_yoy_pct NOTNULL AS has_inflation,
       real_wage_growth_pct NOTNULL AS has_real_wage_growth,
       (w.is_provisional OR c.is_provisional) IS TRUE AS is_provisional
FROM (SELECT *, month_start AS period FROM dim_month)
LEFT JOIN current_unemployment u USING (market_id, period)
LEFT JOIN current_wages w USING (market_id, period)
LEFT JOIN current_cpi c USING (market_id, period)
LEFT JOIN fct_wages_prices USING (market_id, period)

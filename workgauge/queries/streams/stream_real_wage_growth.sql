SELECT market_id, period, hourly_cao_wage_yoy_pct, cpi_inflation_yoy_pct,
       if(cpi_inflation_yoy_pct > -100,
          round(round((hourly_cao_wage_yoy_pct - cpi_inflation_yoy_pct) * 1e4) * 1e6
                / round((100 + cpi_inflation_yoy_pct) * 1e4)) / 1e4 + 0, NULL) AS real_wage_growth_pct,
       w.is_provisional OR c.is_provisional AS is_provisional,
       w.retrieved_at_utc AS wage_retrieved_at_utc, c.retrieved_at_utc AS cpi_retrieved_at_utc
FROM (SELECT DISTINCT ON (market_id, period) * FROM wages_monthly ORDER BY retrieved_at_utc DESC) w
JOIN (SELECT DISTINCT ON (market_id, period) * FROM cpi_monthly ORDER BY retrieved_at_utc DESC) c
  USING (market_id, period)
WHERE hourly_cao_wage_yoy_pct IS NOT NULL

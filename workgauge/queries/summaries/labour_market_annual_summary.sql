-- uses: fct_labour_market_periodic
SELECT market_id, year(period) AS calendar_year, count(*) AS months_observed,
       round(sum(round(unemployed_thousands * 1e4)) / (count(unemployed_thousands) * 1e3)) / 1e1 + 0
           AS avg_unemployed_thousands,
       round(sum(round(unemployment_rate_pct * 1e4)) / (count(unemployment_rate_pct) * 1e2)) / 1e2 + 0
           AS avg_unemployment_rate_pct,
       round(sum(round(cpi_inflation_yoy_pct * 1e4)) / (count(cpi_inflation_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_inflation_yoy_pct,
       round(sum(round(hourly_cao_wage_yoy_pct * 1e4)) / (count(hourly_cao_wage_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_nominal_wage_growth_pct,
       round(sum(round(real_wage_growth_pct * 1e4)) / (count(real_wage_growth_pct) * 1e2)) / 1e2 + 0
           AS avg_real_wage_growth_pct,
       max(is_provisional) AS includes_provisional_data
FROM fct_labour_market_periodic GROUP BY ALL

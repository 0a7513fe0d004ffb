-- uses: fct_wages_prices
SELECT market_id, year(period) AS calendar_year, count(*) AS months_observed,
       round(sum(round(hourly_cao_wage_yoy_pct * 1e4)) / (count(hourly_cao_wage_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_nominal_wage_growth_pct,
       round(sum(round(cpi_inflation_yoy_pct * 1e4)) / (count(cpi_inflation_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_inflation_yoy_pct,
       round(sum(round(real_wage_growth_pct * 1e4)) / (count(real_wage_growth_pct) * 1e2)) / 1e2 + 0
           AS avg_real_wage_growth_pct,
       count(if(real_wage_growth_pct > 0, 1, NULL)) AS months_with_positive_real_wage_growth,
       max(is_provisional) AS includes_provisional_data
FROM fct_wages_prices GROUP BY ALL

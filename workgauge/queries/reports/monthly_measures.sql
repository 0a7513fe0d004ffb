-- uses: selected_months
SELECT selection_id, market_id, avg(unemployment_rate_pct) / 100 AS unemployment_rate,
       avg(unemployed_thousands) AS unemployed_thousands, avg(hourly_cao_wage_yoy_pct) / 100 AS nominal_wage_growth,
       avg(cpi_inflation_yoy_pct) / 100 AS cpi_inflation, avg(real_wage_growth_pct) / 100 AS real_wage_growth,
       count(real_wage_growth_pct) AS months_with_real_wage_data
FROM report_selections LEFT JOIN selected_months USING (selection_id, market_id) GROUP BY ALL

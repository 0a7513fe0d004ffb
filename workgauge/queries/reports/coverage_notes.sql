-- uses: selected_months
WITH counts AS (
    SELECT selection_id, market_id, count(hourly_cao_wage_yoy_pct) AS w, count(cpi_inflation_yoy_pct) AS c,
           count(real_wage_growth_pct) AS r
    FROM report_selections LEFT JOIN selected_months USING (selection_id, market_id) GROUP BY ALL
), starts AS (
    SELECT market_id, min(if(has_inflation, period, NULL)) AS cpi_from,
           min(if(has_wage_growth, period, NULL)) AS wage_growth_from,
           min(if(has_real_wage_growth, period, NULL)) AS real_growth_from
    FROM dashboard_monthly_trends GROUP BY ALL
)
SELECT selection_id, market_id, if(r = 0, 'none', 'some') AS real_wage_coverage,
       CASE 0 WHEN w + c + r THEN 'none' WHEN w + r THEN 'cpi_only' ELSE 'full' END AS wage_inflation_coverage,
       cpi_from, wage_growth_from, real_growth_from
FROM counts LEFT JOIN starts USING (market_id)

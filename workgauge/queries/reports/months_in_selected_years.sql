-- uses: dashboard_monthly_trends
SELECT selection_id, direction, m.*,
       CASE real_wage_growth_pct < 0 WHEN true THEN 'Negative' WHEN false THEN 'Non-negative' END AS class
FROM report_selections s JOIN dashboard_monthly_trends m ON s.market_id = m.market_id
WHERE coalesce(len(selected_years), 0) = 0 OR list_contains(selected_years, calendar_year)

-- uses: dim_month, dashboard_quarterly_tightness
SELECT selection_id, q.*
FROM report_selections s
JOIN dashboard_quarterly_tightness q ON s.market_id = q.market_id
LEFT JOIN dim_month d ON d.market_id = q.market_id AND d.month_start = q.quarter_month_start
WHERE coalesce(len(selected_years), 0) = 0 OR list_contains(selected_years, d.calendar_year)

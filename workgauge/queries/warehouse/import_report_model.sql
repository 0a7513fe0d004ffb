-- uses: dim_month, dashboard_monthly_trends, dashboard_quarterly_tightness, dashboard_kpis
WITH imported(extract_name, market_id, day, related) AS (
    SELECT 'calendar', c.market_id, month_start, m.market_id IS NOT NULL
    FROM dim_month c LEFT JOIN dashboard_monthly_trends m ON m.market_id = c.market_id AND period = month_start
    UNION ALL
    SELECT 'monthly', m.market_id, period, c.market_id IS NOT NULL
    FROM dashboard_monthly_trends m LEFT JOIN dim_month c ON m.market_id = c.market_id AND period = month_start
    UNION ALL
    SELECT 'quarterly', q.market_id, q.quarter_end, c.market_id IS NOT NULL
    FROM dashboard_quarterly_tightness q
    LEFT JOIN dim_month c ON q.market_id = c.market_id AND quarter_month_start = month_start
    UNION ALL
    SELECT 'headline', market_id, NULL, true FROM dashboard_kpis
)
SELECT market_id,
       count(*) FILTER (extract_name = 'calendar') AS calendar_rows,
       count(*) FILTER (extract_name = 'monthly') AS monthly_rows,
       count(*) FILTER (extract_name = 'quarterly') AS quarterly_rows,
       count(*) FILTER (extract_name = 'headline') AS headline_rows,
       count(*) FILTER (extract_name != 'quarterly' AND NOT related) AS unrelated_months,
       count(*) FILTER (extract_name = 'quarterly' AND NOT related) AS unrelated_quarters,
       min(day) FILTER (extract_name = 'quarterly' AND NOT related) AS first_unrelated_quarter,
       max(day) FILTER (extract_name = 'quarterly' AND NOT related) AS last_unrelated_quarter,
       bool_and(related) AS passed
FROM imported GROUP BY market_id

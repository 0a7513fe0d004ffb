-- uses: agg_wages_prices_annual, dashboard_monthly_trends, dashboard_quarterly_tightness, dashboard_kpis
WITH dated(model, market_id, day) AS (
    SELECT 'dim_month', market_id, month_start FROM dim_month
    UNION ALL
    SELECT 'fct_wages_prices', market_id, period FROM fct_wages_prices
    UNION ALL
    SELECT 'fct_vacancies', market_id, quarter_end FROM fct_vacancies
    UNION ALL
    SELECT 'fct_labour_market_periodic', market_id, period FROM fct_labour_market_periodic
    UNION ALL
    SELECT 'agg_wages_prices_annual', market_id, make_date(calendar_year, 1, 1) FROM agg_wages_prices_annual
    UNION ALL
    SELECT 'dashboard_monthly_trends', market_id, period FROM dashboard_monthly_trends
    UNION ALL
    SELECT 'dashboard_quarterly_tightness', market_id, quarter_end FROM dashboard_quarterly_tightness
    UNION ALL
    SELECT 'dashboard_kpis', market_id, unemployment_period FROM dashboard_kpis
)
SELECT model, market_id, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM dated GROUP BY ALL

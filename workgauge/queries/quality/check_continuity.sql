-- uses: dashboard_monthly_trends, fct_labour_market_periodic, fct_vacancies
WITH steps(model, market_id, step) AS (
    SELECT 'dim_month', market_id, calendar_year * 12 + month_number FROM dim_month
    UNION ALL SELECT 'fct_labour_market_periodic', market_id, calendar_year * 12 + month_number
              FROM fct_labour_market_periodic
    UNION ALL SELECT 'dashboard_monthly_trends', market_id, calendar_year * 12 + month_number
              FROM dashboard_monthly_trends
    UNION ALL SELECT 'fct_vacancies', market_id, calendar_year * 4 + calendar_quarter FROM fct_vacancies
)
SELECT model, market_id, max(step) - min(step) + 1 AS expected_periods, count(*) AS actual_periods
FROM steps GROUP BY ALL HAVING expected_periods != actual_periods

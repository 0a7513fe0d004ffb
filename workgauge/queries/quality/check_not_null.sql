-- uses: agg_wages_prices_annual, dashboard_quarterly_tightness, dashboard_kpis
WITH cells AS (
    SELECT 'unemployment_monthly' AS table_name, column_name, market_id, cell FROM current_unemployment
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        unemployed_thousands, unemployment_rate_pct))
    UNION ALL
    SELECT 'fct_labour_market_periodic' AS table_name, column_name, market_id, cell FROM fct_labour_market_periodic
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        unemployed_thousands, unemployment_rate_pct))
    UNION ALL
    SELECT 'vacancies_quarterly' AS table_name, column_name, market_id, cell FROM current_vacancies
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        unfilled_vacancies_thousands))
    UNION ALL
    SELECT 'cpi_monthly' AS table_name, column_name, market_id, cell FROM current_cpi
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        cpi_inflation_yoy_pct))
    UNION ALL
    SELECT 'fct_vacancies' AS table_name, column_name, market_id, cell FROM fct_vacancies
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        unfilled_vacancies_thousands, unemployed_thousands, vacancies_per_100_unemployed))
    UNION ALL
    SELECT 'fct_wages_prices' AS table_name, column_name, market_id, cell FROM fct_wages_prices
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        hourly_cao_wage_yoy_pct, cpi_inflation_yoy_pct, real_wage_growth_pct))
    UNION ALL
    SELECT 'agg_wages_prices_annual' AS table_name, column_name, market_id, cell FROM agg_wages_prices_annual
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        avg_real_wage_growth_pct))
    UNION ALL
    SELECT 'dashboard_quarterly_tightness' AS table_name, column_name, market_id, cell FROM dashboard_quarterly_tightness
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vacancies_per_100_unemployed))
    UNION ALL
    SELECT 'dashboard_kpis' AS table_name, column_name, market_id, cell FROM dashboard_kpis
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        unemployment_rate_pct, vacancies_per_100_unemployed, real_wage_growth_pct))
)
SELECT table_name, column_name, market_id, count(*) AS null_rows FROM cells WHERE cell IS NULL GROUP BY ALL

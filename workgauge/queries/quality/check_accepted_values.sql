-- uses: fct_wages_prices, dashboard_quarterly_tightness
WITH cells(table_name, column_name, bad_value, market_id) AS (
    SELECT 'fct_wages_prices', 'wage_status', wage_status, market_id FROM fct_wages_prices
    UNION ALL SELECT 'fct_wages_prices', 'cpi_status', cpi_status, market_id FROM fct_wages_prices
    UNION ALL SELECT 'fct_vacancies', 'tightness_direction_qoq', tightness_direction_qoq, market_id
              FROM fct_vacancies
    UNION ALL SELECT 'dashboard_quarterly_tightness', 'tightness_direction_qoq', tightness_direction_qoq, market_id
              FROM dashboard_quarterly_tightness
)
SELECT table_name, column_name, bad_value, count(*) AS row_count, count(DISTINCT market_id) AS markets
FROM cells
WHERE NOT list_contains(if(table_name = 'fct_wages_prices', ['final', 'provisional'],
                           ['tighter', 'looser', 'unchanged', 'not_available']), bad_value)
GROUP BY ALL

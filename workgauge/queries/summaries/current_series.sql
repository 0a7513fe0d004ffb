-- uses: current_unemployment, current_vacancies, current_wages, current_cpi
SELECT 'unemployment' AS dataset, market_id, period, unemployed_thousands AS level,
       unemployment_rate_pct AS headline, NULL::VARCHAR AS status, retrieved_at_utc
FROM current_unemployment
UNION ALL
SELECT 'vacancies', market_id, quarter_end, unfilled_vacancies_thousands, unfilled_vacancies_thousands,
       status, retrieved_at_utc
FROM current_vacancies
UNION ALL
SELECT 'wages', market_id, period, hourly_cao_wage_index_2020, hourly_cao_wage_yoy_pct, status, retrieved_at_utc
FROM current_wages
UNION ALL
SELECT 'cpi', market_id, period, cpi_index_2025, cpi_inflation_yoy_pct, status, retrieved_at_utc
FROM current_cpi

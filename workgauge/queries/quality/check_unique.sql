-- uses: last_unemployment_delivery, last_vacancies_delivery, last_wages_delivery, last_cpi_delivery
WITH keys AS (
    SELECT 'unemployment_monthly' AS table_name, market_id, period::VARCHAR AS period, source_period
    FROM last_unemployment_delivery
    UNION ALL BY NAME
    SELECT 'vacancies_quarterly' AS table_name, market_id, quarter_end::VARCHAR AS quarter_end, source_period
    FROM last_vacancies_delivery
    UNION ALL BY NAME
    SELECT 'wages_monthly' AS table_name, market_id, period::VARCHAR AS period, source_period
    FROM last_wages_delivery
    UNION ALL BY NAME
    SELECT 'cpi_monthly' AS table_name, market_id, period::VARCHAR AS period, source_period
    FROM last_cpi_delivery
)
SELECT table_name, column_name, market_id, repeated_value, count(*) AS occurrences
FROM (UNPIVOT keys ON period, quarter_end, source_period INTO NAME column_name VALUE repeated_value)
GROUP BY ALL HAVING occurrences > 1

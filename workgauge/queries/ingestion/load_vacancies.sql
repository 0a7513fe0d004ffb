-- uses: loaded_lines, current_vacancies
SELECT market_id, period AS quarter_end, source_period, a AS unfilled_vacancies_thousands,
       status, source_status, is_provisional, source_table_id, retrieved_at_utc, file_id
FROM loaded_lines WHERE dataset = 'vacancies'
UNION ALL
SELECT *, NULL FROM current_vacancies
WHERE market_id NOT IN (SELECT market_id FROM loaded_lines WHERE dataset = 'vacancies')

-- uses: loaded_lines, current_unemployment
SELECT market_id, period, source_period, a AS unemployed_thousands, b AS unemployment_rate_pct,
       source_table_id, retrieved_at_utc, file_id
FROM loaded_lines WHERE dataset = 'unemployment'
UNION ALL
SELECT *, NULL FROM current_unemployment
WHERE market_id NOT IN (SELECT market_id FROM loaded_lines WHERE dataset = 'unemployment')

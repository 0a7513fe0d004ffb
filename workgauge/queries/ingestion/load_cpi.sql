-- uses: loaded_lines, current_cpi
SELECT market_id, period, source_period, a AS cpi_index_2025, b AS cpi_inflation_yoy_pct,
       status, source_status, is_provisional, source_table_id, retrieved_at_utc, file_id
FROM loaded_lines WHERE dataset = 'cpi'
UNION ALL
SELECT *, NULL FROM current_cpi
WHERE market_id NOT IN (SELECT market_id FROM loaded_lines WHERE dataset = 'cpi')

-- uses: loaded_lines, current_wages
SELECT market_id, period, source_period, a AS hourly_cao_wage_index_2020, b AS hourly_cao_wage_yoy_pct,
       status, source_status, is_provisional, source_table_id, retrieved_at_utc, file_id
FROM loaded_lines WHERE dataset = 'wages'
UNION ALL
SELECT *, NULL FROM current_wages
WHERE market_id NOT IN (SELECT market_id FROM loaded_lines WHERE dataset = 'wages')

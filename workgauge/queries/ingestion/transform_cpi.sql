-- uses: accepted_records
SELECT snapshot_id, market_id, period, source_period,
       a AS cpi_index_2025, b AS cpi_inflation_yoy_pct,
       status, label AS source_status, is_provisional, table_id AS source_table_id, retrieved_at_utc
FROM accepted_records WHERE dataset = 'cpi'

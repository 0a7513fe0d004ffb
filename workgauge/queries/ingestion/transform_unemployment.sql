-- uses: accepted_records
SELECT snapshot_id, market_id, period, source_period,
       a AS unemployed_thousands, b AS unemployment_rate_pct,
       table_id AS source_table_id, retrieved_at_utc
FROM accepted_records WHERE dataset = 'unemployment'

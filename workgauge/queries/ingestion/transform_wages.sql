-- uses: accepted_records
SELECT snapshot_id, market_id, period, source_period,
       a AS hourly_cao_wage_index_2020, b AS hourly_cao_wage_yoy_pct,
       status, label AS source_status, is_provisional, table_id AS source_table_id, retrieved_at_utc
FROM accepted_records WHERE dataset = 'wages'

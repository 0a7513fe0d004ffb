-- uses: accepted_records
SELECT snapshot_id, market_id, period AS quarter_end, source_period,
       a AS unfilled_vacancies_thousands,
       status, label AS source_status, is_provisional, table_id AS source_table_id, retrieved_at_utc
FROM accepted_records WHERE dataset = 'vacancies'

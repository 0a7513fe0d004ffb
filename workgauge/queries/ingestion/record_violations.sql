-- uses: checked_records
SELECT snapshot_id, record_number, market_id, dataset, violation, record_text
FROM checked_records WHERE violation IS NOT NULL

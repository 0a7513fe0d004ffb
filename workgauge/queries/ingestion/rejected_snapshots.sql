-- uses: checked_records
WITH contents AS (
    SELECT snapshot_id, NOT min(sound) AS unsound, count(period_key) > count(DISTINCT period_key) AS repeats
    FROM period_metadata GROUP BY ALL
), findings AS (
    SELECT snapshot_id, max(kept) AS any_kept, arg_min(violation, record_number) AS violation,
           min(record_number) FILTER (violation IS NOT NULL) AS failed_at
    FROM checked_records GROUP BY snapshot_id
), verdicts AS (
    SELECT s.snapshot_id, s.market_id, s.dataset, violation, failed_at, any_kept,
           CASE WHEN coalesce(s.table_id, '') = '' THEN 'no_table_id'
                WHEN s.retrieved_at_utc IS NULL THEN 'no_retrieval_time'
                WHEN s.dataset = 'unemployment' THEN NULL
                WHEN m.snapshot_id IS NULL THEN 'no_metadata'
                WHEN m.table_id IS DISTINCT FROM s.table_id THEN 'table_id_mismatch'
                WHEN unsound THEN 'bad_metadata_record' WHEN repeats THEN 'duplicate_key' END AS fault
    FROM raw_snapshots s
    LEFT JOIN findings f ON f.snapshot_id = s.snapshot_id
    LEFT JOIN raw_snapshots m ON m.snapshot_id = s.periods_snapshot_id
    LEFT JOIN contents c ON c.snapshot_id = s.periods_snapshot_id
    WHERE s.resource_name = 'TypedDataSet' AND s.dataset IN (SELECT dataset FROM dataset_layouts)
)
SELECT snapshot_id, market_id, dataset, coalesce(fault, violation, if(any_kept, NULL, 'no_period_in_scope')) AS rule,
       if(fault IS NULL, failed_at, NULL) AS record_number
FROM verdicts WHERE rule IS NOT NULL

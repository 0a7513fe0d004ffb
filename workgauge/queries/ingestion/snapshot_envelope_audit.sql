-- uses: period_metadata
WITH contents AS (
    SELECT snapshot_id, NOT min(sound) AS unsound,
           count(period_key) FILTER (sound) > count(DISTINCT period_key) FILTER (sound) AS repeats,
           max(sound AND label NOT IN ('Definitief', 'Voorlopig')) AS strange
    FROM period_metadata GROUP BY ALL
), faults AS (
    SELECT s.snapshot_id, s.dataset, s.resource_name, unnest([
        if(coalesce(s.table_id, '') = '', 'no_table_id', NULL),
        if(s.retrieved_at_utc IS NULL, 'no_retrieval_time', NULL),
        if(coalesce(len(s.records), 0) = 0, 'no_records', NULL),
        if(s.row_count IS DISTINCT FROM coalesce(len(s.records), 0), 'count_mismatch', NULL),
        if(unsound, 'bad_metadata_record', NULL), if(repeats, 'duplicate_key', NULL),
        if(strange, 'unknown_status', NULL),
        CASE WHEN s.resource_name != 'TypedDataSet' OR s.dataset NOT IN ('vacancies', 'wages', 'cpi') THEN NULL
             WHEN m.snapshot_id IS NULL THEN 'no_metadata'
             WHEN m.table_id IS DISTINCT FROM s.table_id THEN 'table_id_mismatch' END
    ]) AS fault
    FROM raw_snapshots s
    LEFT JOIN contents c ON c.snapshot_id = s.snapshot_id AND s.resource_name = 'Periods'
    LEFT JOIN raw_snapshots m ON m.snapshot_id = s.periods_snapshot_id
)
SELECT snapshot_id, fault, dataset, resource_name FROM faults WHERE fault IS NOT NULL

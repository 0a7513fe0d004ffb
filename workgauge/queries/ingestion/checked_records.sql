-- uses: dated_records, dataset_layouts, period_metadata
WITH labels AS (
    SELECT DISTINCT ON (snapshot_id, period_key) snapshot_id AS periods_snapshot_id,
           period_key AS source_period, label, true AS listed
    FROM period_metadata ORDER BY record_number
), identified AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN dataset != 'unemployment'
                 AND [json_extract_string(doc, name) FOR name IN dimensions] IS DISTINCT FROM codes
                    THEN 'wrong_dimension'
                WHEN period IS NULL OR NOT contains(source_period, frequency) THEN 'bad_period' END AS early,
           early IS NULL AND year(period) >= first_year AS kept,
           if(json_type(doc, first_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (doc ->> first_field)::DOUBLE, NULL) AS a,
           if(json_type(doc, second_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (doc ->> second_field)::DOUBLE, NULL) AS b
    FROM dated_records JOIN dataset_layouts USING (dataset)
)
SELECT *, CASE
    WHEN NOT kept THEN early
    WHEN record_number > min(record_number) OVER (PARTITION BY snapshot_id, kept, period) THEN 'duplicate_period'
    WHEN a IS NULL OR b IS NULL AND (dataset IN ('unemployment', 'cpi') OR json_type(doc, second_field) != 'NULL')
        THEN 'bad_type'
    WHEN if(dataset IN ('wages', 'cpi'), a <= 0 OR b <= -100, a < 0 OR b < 0) OR b > 100 THEN 'out_of_range'
    WHEN dataset = 'unemployment' THEN NULL
    WHEN listed IS NULL THEN 'missing_metadata'
    WHEN coalesce(label, '') NOT IN ('Definitief', 'Voorlopig') THEN 'unknown_status' END AS violation
FROM identified LEFT JOIN labels USING (periods_snapshot_id, source_period)

-- uses: dated_records, dataset_layouts
SELECT dataset, source_period,
       CASE WHEN period IS NULL THEN 'invalid' WHEN day(period) = 1 THEN 'month' ELSE 'quarter' END AS grain,
       period, (year(period) >= first_year AND contains(source_period, frequency)) IS TRUE AS in_scope,
       count(*) AS record_count, count(DISTINCT snapshot_id) AS snapshot_count
FROM dated_records LEFT JOIN dataset_layouts USING (dataset)
WHERE source_period IS NOT NULL GROUP BY ALL

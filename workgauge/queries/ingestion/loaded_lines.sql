-- uses: enforce_table_contract
SELECT * FROM csv_lines WHERE file_id IN (
    SELECT last(file_id ORDER BY landed_at, file_id)
    FROM enforce_table_contract JOIN staging_files USING (file_id, market_id, dataset)
    WHERE loadable GROUP BY market_id, dataset
)

-- uses: read_pages, dataset_layouts
SELECT page_id, entry_number, market_id, table_id, entry ->> 'Periods' AS source_period,
       if(json_type(entry, first_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (entry ->> first_field)::DOUBLE, NULL)
           AS first_measure,
       if(json_type(entry, second_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (entry ->> second_field)::DOUBLE, NULL)
           AS second_measure
FROM (
    SELECT page_id, market_id, table_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
    FROM read_pages WHERE resource_name = 'TypedDataSet'
) JOIN dataset_layouts ON table_id = source_id
WHERE json_type(entry, 'Periods') = 'VARCHAR' AND contains(source_period, frequency)
  AND [json_extract_string(entry, name) FOR name IN dimensions] IS NOT DISTINCT FROM codes

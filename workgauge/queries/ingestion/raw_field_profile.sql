-- uses: raw_records
SELECT dataset, resource_name, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT (snapshot_id, record_number)) AS record_count,
       count(DISTINCT snapshot_id) AS snapshot_count, min(snapshot_id) AS first_snapshot_id
FROM (SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM raw_records)
GROUP BY ALL

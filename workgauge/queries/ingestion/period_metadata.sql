-- uses: raw_records
SELECT snapshot_id, record_number,
       if(json_type(doc, 'Key') = 'VARCHAR', doc ->> 'Key', NULL) AS period_key,
       if(json_type(doc, 'Status') = 'VARCHAR', doc ->> 'Status', NULL) AS label,
       (period_key != '' AND label != '') IS TRUE AS sound
FROM raw_records

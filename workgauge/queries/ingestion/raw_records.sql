WITH listed AS (
    SELECT * EXCLUDE records, unnest(records) AS record_text, generate_subscripts(records, 1) AS record_number
    FROM raw_snapshots
)
SELECT *, if(json_valid(record_text) AND regexp_matches(record_text, '^\s*\{'), record_text, NULL)::JSON AS doc
FROM listed

WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM api_pages
)
SELECT *, if(json_type(doc, '$.value') = 'ARRAY', json_extract(doc, '$.value[*]'), NULL) AS entries,
       coalesce(nullif(doc ->> '$."@odata.nextLink"', ''), nullif(doc ->> '$."odata.nextLink"', '')) AS link,
       entries IS NOT NULL AND list_has_all(['OBJECT'], json_type(doc, '$.value[*]'))
           AND coalesce(json_type(doc, '$."@odata.nextLink"'), 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(json_type(doc, '$."odata.nextLink"'), 'NULL') IN ('NULL', 'VARCHAR') AS sound
FROM parsed

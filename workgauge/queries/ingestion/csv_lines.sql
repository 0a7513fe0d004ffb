WITH lines AS (
    SELECT file_id, market_id, dataset, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
    FROM staging_files
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces,
           [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS f,
           CASE dataset WHEN 'unemployment' THEN 6 WHEN 'vacancies' THEN 8 ELSE 9 END AS width
    FROM lines WHERE line != ''
), typed AS (
    SELECT *, if(regexp_full_match(f[1], '\d{4}-\d\d-\d\d'), try_cast(f[1] AS DATE), NULL) AS period,
           f[2] AS source_period,
           [if(regexp_full_match(x, '[-+.\deE]+') AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL)
            FOR x IN f[3:if(width = 8, 3, 4)]] AS numbers,
           if(width > 6, f[-5], NULL) AS status, if(width > 6, f[-4], NULL) AS source_status,
           if(width > 6 AND lower(f[-3]) IN ('true', 'false'), lower(f[-3]) = 'true', NULL) AS is_provisional,
           f[-2] AS source_table_id,
           if(regexp_full_match(f[-1], '\d{4}-\d\d-\d\dT\d\d:\d\d[\d:.]*(Z|[-+][\d:]+)'),
              try_cast(f[-1] AS TIMESTAMPTZ), NULL) AS retrieved_at_utc
    FROM cut
)
SELECT *, numbers[1] AS a, numbers[2] AS b,
       len(f) = width AND array_to_string(pieces, ',') = line
           AND (period ISNULL) = (f[1] ISNULL) AND list_count(numbers) = list_count(f[3:2 + len(numbers)])
           AND (width = 6 OR (is_provisional ISNULL) = (f[-3] ISNULL))
           AND (retrieved_at_utc ISNULL) = (f[-1] ISNULL) AS formed
FROM typed

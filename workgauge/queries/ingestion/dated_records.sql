-- uses: raw_records
SELECT *, if(json_type(doc, 'Periods') = 'VARCHAR', doc ->> 'Periods', NULL) AS source_period,
       CASE WHEN source_period LIKE '0000%' THEN NULL
            WHEN regexp_full_match(source_period, '[0-9]{4}MM(0[1-9]|1[012])')
                THEN make_date(source_period[:4]::INT, source_period[7:]::INT, 1)
            WHEN regexp_full_match(source_period, '[0-9]{4}KW0[1234]')
                THEN last_day(make_date(source_period[:4]::INT, 3 * source_period[7:]::INT, 1)) END AS period
FROM raw_records WHERE resource_name = 'TypedDataSet'

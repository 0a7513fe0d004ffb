-- uses: csv_lines
SELECT *, data_lines > 0
          AND malformed_lines + null_lines + check_lines + duplicate_dates + duplicate_source_periods = 0 AS loadable
FROM (
    SELECT file_id, market_id, dataset, count(line) AS data_lines, count(*) FILTER (NOT formed) AS malformed_lines,
           count(*) FILTER (formed AND list_count(f) + (dataset = 'wages' AND b IS NULL)::INT < width) AS null_lines,
           count(*) FILTER (formed AND (if(width = 9, a <= 0 OR b <= -100, a < 0 OR b < 0) OR b > 100
                                        OR status NOT IN ('final', 'provisional'))) AS check_lines,
           count(period) FILTER (formed) - count(DISTINCT period) FILTER (formed) AS duplicate_dates,
           count(source_period) FILTER (formed) - count(DISTINCT source_period) FILTER (formed)
               AS duplicate_source_periods
    FROM staging_files LEFT JOIN csv_lines USING (file_id, market_id, dataset)
    WHERE dataset IN ('unemployment', 'vacancies', 'wages', 'cpi') GROUP BY ALL
)

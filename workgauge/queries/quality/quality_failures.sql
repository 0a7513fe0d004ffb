-- uses: last_unemployment_delivery, last_vacancies_delivery, last_wages_delivery, last_cpi_delivery
-- uses: dataset_layouts
WITH delivered(dataset, market_id, period, a, b, status, is_provisional, source_table_id) AS (
    SELECT 'unemployment', market_id, period, unemployed_thousands, unemployment_rate_pct,
           'final', false, source_table_id
    FROM last_unemployment_delivery
    UNION ALL
    SELECT 'vacancies', market_id, quarter_end, unfilled_vacancies_thousands, NULL,
           status, is_provisional, source_table_id
    FROM last_vacancies_delivery
    UNION ALL
    SELECT 'wages', market_id, period, hourly_cao_wage_index_2020, hourly_cao_wage_yoy_pct,
           status, is_provisional, source_table_id
    FROM last_wages_delivery
    UNION ALL
    SELECT 'cpi', market_id, period, cpi_index_2025, cpi_inflation_yoy_pct, status, is_provisional, source_table_id
    FROM last_cpi_delivery
), faults AS (
    SELECT dataset, market_id, unnest([
        if(copies > 1, if(frequency = 'KW', 'duplicate_quarters', 'duplicate_periods'), NULL),
        if(if(dataset IN ('wages', 'cpi'), a <= 0 OR b <= -100, a < 0 OR b < 0) OR b > 100, 'invalid_values', NULL),
        if(source_table_id != source_id, 'unexpected_source_ids', NULL),
        if(dataset IN ('wages', 'cpi') AND day(period) > 1, 'invalid_month_starts', NULL),
        if(frequency = 'KW' AND quarter(period) = quarter(period + 1), 'invalid_quarter_ends', NULL),
        if(status != if(is_provisional, 'provisional', 'final'), 'invalid_status', NULL),
        if(dataset = 'wages' AND b IS NULL AND year(period) != 2020, 'unexpected_null_growth', NULL),
        if(dataset = 'cpi' AND a + b IS NULL, 'unexpected_nulls', NULL)
    ]) AS check_name, period, copies
    FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL) JOIN dataset_layouts USING (dataset)
), spanned AS (
    SELECT dataset, market_id, if(dataset = 'vacancies', 'quarter', 'month') AS unit,
           to_months(if(dataset = 'vacancies', 3, 1)) AS step, min(period) AS opening, max(period) AS closing,
           date_diff('quarter', min(period), max(period)) + 1 - count(DISTINCT period) AS lacking
    FROM delivered GROUP BY ALL
), calendar AS (
    SELECT dataset, market_id, 'missing_' || unit || 's' AS check_name, lacking,
           if(unit = 'month', start::DATE, (start + step)::DATE - 1) AS period
    FROM (SELECT *, unnest(generate_series(date_trunc(unit, opening), closing, step)) AS start FROM spanned)
)
SELECT * FROM faults WHERE check_name IS NOT NULL
UNION ALL
SELECT dataset, market_id, check_name, period, 0
FROM calendar ANTI JOIN (
    SELECT dataset, market_id,
           if(dataset = 'vacancies', last_day(date_trunc('quarter', period) + INTERVAL 2 MONTH), period) AS period
    FROM delivered
) present USING (dataset, market_id, period)
QUALIFY dataset != 'vacancies' OR row_number() OVER (PARTITION BY dataset, market_id ORDER BY period) <= lacking

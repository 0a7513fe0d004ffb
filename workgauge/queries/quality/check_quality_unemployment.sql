-- uses: last_unemployment_delivery
WITH counts AS (
    SELECT market_id,
           count(*) - count(DISTINCT period) AS duplicate_periods,
           1 + date_diff('month', min(period), max(period)) - count(DISTINCT if(day(period) = 1, period, NULL))
               AS missing_months,
           count(if(unemployed_thousands < 0 OR abs(unemployment_rate_pct - 50) > 50, 1, NULL))
               AS invalid_values,
           count(if(source_table_id != '80590ENG', 1, NULL)) AS unexpected_source_ids
    FROM last_unemployment_delivery GROUP BY market_id
)
SELECT *, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE market_id) INTO NAME check_name VALUE failed_rows)

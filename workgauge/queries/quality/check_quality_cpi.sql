-- uses: last_cpi_delivery
WITH counts AS (
    SELECT market_id,
           count(*) - count(DISTINCT period) AS duplicate_periods,
           1 + date_diff('month', min(period), max(period)) - count(DISTINCT if(day(period) = 1, period, NULL))
               AS missing_months,
           count(if(day(period) > 1, 1, NULL)) AS invalid_month_starts,
           count(if(cpi_index_2025 <= 0 OR abs(cpi_inflation_yoy_pct) > 100
                    OR cpi_inflation_yoy_pct = -100, 1, NULL))
               AS invalid_values,
           count(*) - count(cpi_index_2025 + cpi_inflation_yoy_pct) AS unexpected_nulls,
           count(if((status, is_provisional) NOT IN (('final', false), ('provisional', true)), 1, NULL))
               AS invalid_status,
           count(if(source_table_id != '86141ENG', 1, NULL)) AS unexpected_source_ids
    FROM last_cpi_delivery GROUP BY market_id
)
SELECT *, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE market_id) INTO NAME check_name VALUE failed_rows)

-- uses: last_wages_delivery
WITH counts AS (
    SELECT market_id,
           count(*) - count(DISTINCT period) AS duplicate_periods,
           1 + date_diff('month', min(period), max(period)) - count(DISTINCT if(day(period) = 1, period, NULL))
               AS missing_months,
           count(if(day(period) > 1, 1, NULL)) AS invalid_month_starts,
           count(if(hourly_cao_wage_index_2020 <= 0 OR abs(hourly_cao_wage_yoy_pct) > 100
                    OR hourly_cao_wage_yoy_pct = -100, 1, NULL))
               AS invalid_values,
           count(if(hourly_cao_wage_yoy_pct ISNULL AND year(period) != 2020, 1, NULL))
               AS unexpected_null_growth,
           count(if((status, is_provisional) NOT IN (('final', false), ('provisional', true)), 1, NULL))
               AS invalid_status,
           count(if(source_table_id != '85663ENG', 1, NULL)) AS unexpected_source_ids
    FROM last_wages_delivery GROUP BY market_id
)
SELECT *, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE market_id) INTO NAME check_name VALUE failed_rows)

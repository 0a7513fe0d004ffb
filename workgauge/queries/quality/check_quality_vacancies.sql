-- uses: last_vacancies_delivery
WITH counts AS (
    SELECT market_id,
           count(*) - count(DISTINCT quarter_end) AS duplicate_quarters,
           greatest(0, 1 + date_diff('quarter', min(quarter_end), max(quarter_end))
                       - count(DISTINCT quarter_end))
               AS missing_quarters,
           count(if(quarter(quarter_end) = quarter(quarter_end + 1), 1, NULL)) AS invalid_quarter_ends,
           count(if(unfilled_vacancies_thousands < 0, 1, NULL)) AS invalid_values,
           count(if((status, is_provisional) NOT IN (('final', false), ('provisional', true)), 1, NULL))
               AS invalid_status,
           count(if(source_table_id != '84545ENG', 1, NULL)) AS unexpected_source_ids
    FROM last_vacancies_delivery GROUP BY market_id
)
SELECT *, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE market_id) INTO NAME check_name VALUE failed_rows)

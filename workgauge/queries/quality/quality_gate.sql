-- uses: check_quality_unemployment, check_quality_vacancies, check_quality_wages, check_quality_cpi
WITH checks AS (
    SELECT *, 'unemployment.' || check_name AS name FROM check_quality_unemployment
    UNION ALL SELECT *, 'vacancies.' || check_name AS name FROM check_quality_vacancies
    UNION ALL SELECT *, 'wages.' || check_name AS name FROM check_quality_wages
    UNION ALL SELECT *, 'cpi.' || check_name AS name FROM check_quality_cpi
)
SELECT market_id, count(*) AS checks_run, count(if(passed, NULL, 1)) AS checks_failed,
       sum(failed_rows)::BIGINT AS failed_rows,
       coalesce(string_agg(if(passed, NULL, name), ',' ORDER BY name), '') AS failed_checks, min(passed) AS passed
FROM checks GROUP BY market_id

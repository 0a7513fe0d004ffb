-- uses: current_vacancies
WITH filled AS (
    SELECT DISTINCT market_id, quarter_end, filled_jobs_thousands AS f FROM filled_jobs_quarterly
    QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1
), checked AS (
    SELECT *, unfilled_vacancies_thousands AS v,
           CASE WHEN v IS NULL OR f IS NULL THEN 'missing_count' WHEN least(v, f) < 0 THEN 'negative_count'
                WHEN v = 0 AND f = 0 THEN 'zero_total' END AS violation
    FROM current_vacancies JOIN filled USING (market_id, quarter_end)
)
SELECT market_id, quarter_end, unfilled_vacancies_thousands, f AS filled_jobs_thousands,
       if(violation IS NULL, v / (v + f) * 100, NULL) AS vacancy_rate_pct, violation, is_provisional
FROM checked

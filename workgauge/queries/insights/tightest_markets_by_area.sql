-- uses: fct_vacancies
SELECT area_id, quarter_end,
       row_number() OVER (PARTITION BY area_id, quarter_end ORDER BY vacancies_per_100_unemployed DESC, market_id)
           AS tightness_rank,
       market_id, vacancies_per_100_unemployed,
       count(*) OVER (PARTITION BY area_id, quarter_end) AS markets_compared
FROM fct_vacancies JOIN markets USING (market_id)
WHERE area_id IS NOT NULL AND vacancies_per_100_unemployed IS NOT NULL
QUALIFY tightness_rank <= 3

-- uses: fct_vacancies
SELECT market_id, calendar_year || ' Q' || calendar_quarter AS quarter_label,
       rank() OVER (PARTITION BY market_id ORDER BY min(quarter_end)) AS sort_position,
       avg(vacancies_per_100_unemployed) AS vacancies_per_100_unemployed
FROM fct_vacancies GROUP BY market_id, calendar_year, calendar_quarter

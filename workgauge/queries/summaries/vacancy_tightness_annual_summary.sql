-- uses: fct_vacancies
SELECT market_id, year(quarter_end) AS calendar_year, count(*) AS quarters_observed,
       round(sum(round(unfilled_vacancies_thousands * 1e4)) / (count(unfilled_vacancies_thousands) * 1e3)) / 1e1 + 0
           AS avg_unfilled_vacancies_thousands,
       round(sum(round(unemployment_rate_pct * 1e4)) / (count(unemployment_rate_pct) * 1e2)) / 1e2 + 0
           AS avg_unemployment_rate_pct,
       round(sum(round(vacancies_per_100_unemployed * 1e4)) / (count(vacancies_per_100_unemployed) * 1e2)) / 1e2 + 0
           AS avg_vacancies_per_100_unemployed,
       max(is_provisional) AS includes_provisional_data
FROM fct_vacancies GROUP BY ALL

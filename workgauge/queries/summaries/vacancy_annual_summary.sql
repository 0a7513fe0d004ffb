-- uses: current_vacancies
SELECT market_id, year(quarter_end) AS calendar_year, count(*) AS quarters_observed,
       round(sum(round(unfilled_vacancies_thousands * 1e4)) / (count(unfilled_vacancies_thousands) * 1e3)) / 1e1 + 0
           AS avg_unfilled_vacancies_thousands,
       min(unfilled_vacancies_thousands) AS min_unfilled_vacancies_thousands,
       max(unfilled_vacancies_thousands) AS max_unfilled_vacancies_thousands,
       max(is_provisional) AS includes_provisional_data
FROM current_vacancies GROUP BY ALL

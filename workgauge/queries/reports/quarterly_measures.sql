-- uses: selected_quarters
SELECT selection_id, market_id, count(quarter_end) AS quarters_selected,
       avg(vacancies_per_100_unemployed) AS vacancies_per_100_unemployed,
       avg(unfilled_vacancies_thousands) AS unfilled_vacancies_thousands,
       avg(round(tightness_change_qoq * 100)) / 100 AS tightness_change_qoq
FROM report_selections LEFT JOIN selected_quarters USING (selection_id, market_id) GROUP BY ALL

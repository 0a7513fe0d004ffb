-- uses: last_vacancies_delivery
SELECT DISTINCT * FROM last_vacancies_delivery

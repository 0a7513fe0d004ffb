-- uses: fct_vacancies
SELECT market_id, count(*) AS pair_count, regr_intercept(y, x) AS intercept,
       if(count(DISTINCT y) > 1, regr_slope(y, x), 0) AS elasticity,
       if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT market_id, ln(unemployed_thousands) AS x, ln(unfilled_vacancies_thousands) AS y
    FROM fct_vacancies WHERE unemployed_thousands > 0 AND unfilled_vacancies_thousands > 0
)
GROUP BY ALL HAVING pair_count >= 8 AND count(DISTINCT x) > 1

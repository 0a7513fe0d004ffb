-- uses: fct_vacancies, fct_wages_prices
WITH rates AS (
    SELECT market_id, list(unemployment_rate_pct ORDER BY period) AS rate
    FROM current_unemployment WHERE unemployment_rate_pct IS NOT NULL GROUP BY ALL
), peaks AS (
    SELECT market_id, max(vacancies_per_100_unemployed) AS peak_tightness,
           first(quarter_end ORDER BY vacancies_per_100_unemployed DESC, quarter_end) AS peak_quarter_end,
           last(vacancies_per_100_unemployed ORDER BY quarter_end) AS latest_tightness
    FROM fct_vacancies WHERE vacancies_per_100_unemployed IS NOT NULL GROUP BY ALL
)
SELECT market_id, rate[1] AS first_rate_pct, rate[-1] AS latest_rate_pct,
       peak_tightness, peak_quarter_end, latest_tightness,
       count(if(real_wage_growth_pct >= 0, 1, NULL)) AS months_non_negative,
       count(if(real_wage_growth_pct < 0, 1, NULL)) AS months_negative
FROM rates LEFT JOIN peaks USING (market_id) LEFT JOIN fct_wages_prices USING (market_id)
GROUP BY ALL

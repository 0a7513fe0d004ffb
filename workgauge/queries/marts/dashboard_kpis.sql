-- uses: fct_labour_market_periodic, fct_vacancies, fct_wages_prices
SELECT market_id, u.period AS unemployment_period, u.unemployment_rate_pct, u.unemployed_thousands,
       quarter_end AS vacancy_period, unfilled_vacancies_thousands, vacancies_per_100_unemployed,
       tightness_direction_qoq, status AS vacancy_status, w.period AS wage_price_period,
       w.hourly_cao_wage_yoy_pct, w.cpi_inflation_yoy_pct, w.real_wage_growth_pct, wage_status, cpi_status,
       v.is_provisional AS vacancy_is_provisional, w.is_provisional AS wage_price_is_provisional
FROM (SELECT DISTINCT ON (market_id) * FROM fct_labour_market_periodic ORDER BY period DESC) u
JOIN (SELECT DISTINCT ON (market_id) * FROM fct_vacancies ORDER BY quarter_end DESC) v USING (market_id)
JOIN (SELECT DISTINCT ON (market_id) * FROM fct_wages_prices ORDER BY period DESC) w USING (market_id)

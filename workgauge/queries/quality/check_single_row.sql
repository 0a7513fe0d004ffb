-- uses: dashboard_kpis, current_series
SELECT market_id, (SELECT count(*) FROM dashboard_kpis k WHERE k.market_id = m.market_id) AS row_count,
       market_id IN (SELECT market_id FROM fct_labour_market_periodic) AS has_unemployment,
       market_id IN (SELECT market_id FROM fct_vacancies) AS has_vacancies,
       market_id IN (SELECT market_id FROM fct_wages_prices) AS has_wages_prices
FROM (SELECT market_id FROM markets UNION SELECT market_id FROM current_series) m
WHERE market_id NOT IN (SELECT market_id FROM dashboard_kpis GROUP BY ALL HAVING count(*) = 1)

-- uses: current_unemployment
SELECT market_id, year(period) AS calendar_year, count(*) AS months_observed,
       round(sum(round(unemployed_thousands * 1e4)) / (count(unemployed_thousands) * 1e3)) / 1e1 + 0
           AS avg_unemployed_thousands,
       round(sum(round(unemployment_rate_pct * 1e4)) / (count(unemployment_rate_pct) * 1e2)) / 1e2 + 0
           AS avg_unemployment_rate_pct,
       min(unemployment_rate_pct) AS min_unemployment_rate_pct,
       max(unemployment_rate_pct) AS max_unemployment_rate_pct
FROM current_unemployment GROUP BY ALL

-- uses: current_cpi
SELECT market_id, year(period) AS calendar_year, count(*) AS months_observed,
       round(sum(round(cpi_index_2025 * 1e4)) / (count(cpi_index_2025) * 1e2)) / 1e2 + 0
           AS avg_cpi_index_2025,
       round(sum(round(cpi_inflation_yoy_pct * 1e4)) / (count(cpi_inflation_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_inflation_yoy_pct,
       round(round(min(cpi_inflation_yoy_pct) * 1e4) / 1e2) / 1e2 + 0 AS min_inflation_yoy_pct,
       round(round(max(cpi_inflation_yoy_pct) * 1e4) / 1e2) / 1e2 + 0 AS max_inflation_yoy_pct,
       max(is_provisional) AS includes_provisional_data
FROM current_cpi GROUP BY ALL

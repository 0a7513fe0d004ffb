-- uses: current_series
SELECT market_id, count(if(dataset = 'wages', 1, NULL)) AS wage_rows,
       count(if(dataset = 'cpi', 1, NULL)) AS cpi_rows
FROM current_series GROUP BY ALL HAVING wage_rows != cpi_rows

-- uses: fct_wages_prices
WITH sectors AS (
    SELECT sector_code, year(period) AS calendar_year, count(DISTINCT market_id) AS markets,
           round(sum(round(real_wage_growth_pct * 1e4) * round(employees_thousands * 100))
                 / sum(round(employees_thousands * 100) * 100)) AS cents
    FROM fct_wages_prices JOIN markets USING (market_id)
    WHERE real_wage_growth_pct IS NOT NULL AND sector_code IS NOT NULL AND employees_thousands > 0
    GROUP BY ALL
)
SELECT s.sector_code, s.calendar_year, s.markets, s.cents / 100 + 0 AS real_wage_growth_pct,
       (s.cents - total.cents) / 100 + 0 AS gap_to_total_pp,
       1 + (SELECT count(*) FROM sectors o WHERE o.calendar_year = s.calendar_year AND o.cents > s.cents)
           AS sector_rank
FROM sectors s LEFT JOIN sectors total ON total.calendar_year = s.calendar_year AND total.sector_code = 'SALL  '

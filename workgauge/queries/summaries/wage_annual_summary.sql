-- uses: current_wages
SELECT market_id, year(period) AS calendar_year, count(*) AS months_observed,
       round(sum(round(hourly_cao_wage_index_2020 * 1e4)) / (count(hourly_cao_wage_index_2020) * 1e3)) / 1e1 + 0
           AS avg_wage_index_2020,
       round(sum(round(hourly_cao_wage_yoy_pct * 1e4)) / (count(hourly_cao_wage_yoy_pct) * 1e2)) / 1e2 + 0
           AS avg_wage_growth_yoy_pct,
       count(*) - count(hourly_cao_wage_yoy_pct) AS months_missing_yoy_growth,
       max(is_provisional) AS includes_provisional_data
FROM current_wages GROUP BY ALL

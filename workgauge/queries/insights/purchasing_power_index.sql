-- uses: current_wages, current_cpi
WITH indexed AS (
    SELECT market_id, period, min(period) OVER so_far AS base_period,
           hourly_cao_wage_index_2020 / cpi_index_2025
               / first(hourly_cao_wage_index_2020 / cpi_index_2025) OVER so_far * 100 AS purchasing_power
    FROM current_wages JOIN current_cpi USING (market_id, period)
    WHERE hourly_cao_wage_index_2020 > 0 AND cpi_index_2025 > 0
    WINDOW so_far AS (PARTITION BY market_id ORDER BY period)
)
SELECT *, max(purchasing_power) OVER (PARTITION BY market_id ORDER BY period) AS peak_purchasing_power,
       purchasing_power / peak_purchasing_power * 100 AS pct_of_peak
FROM indexed

-- uses: current_wages, current_cpi
-- Figures are scaled to whole numbers first. A quotient of whole numbers hits a rounding tie exactly.
WITH w AS (SELECT *, round(hourly_cao_wage_yoy_pct * 1e4) AS units FROM current_wages),
     c AS (SELECT *, round(cpi_inflation_yoy_pct * 1e4) AS units FROM current_cpi)
SELECT market_id, period, w.source_period AS wage_source_period, c.source_period AS cpi_source_period,
       hourly_cao_wage_index_2020, hourly_cao_wage_yoy_pct, cpi_index_2025, cpi_inflation_yoy_pct,
       if(c.units > -1e6, round((w.units - c.units) * 1e6 / (1e6 + c.units)) / 1e4 + 0, NULL)
           AS real_wage_growth_pct,
       (w.units - c.units) / 1e4 AS nominal_minus_inflation_pp,
       w.status AS wage_status, c.status AS cpi_status, w.is_provisional OR c.is_provisional AS is_provisional,
       w.retrieved_at_utc AS wage_retrieved_at_utc, c.retrieved_at_utc AS cpi_retrieved_at_utc
FROM w JOIN c USING (market_id, period)
WHERE w.units IS NOT NULL

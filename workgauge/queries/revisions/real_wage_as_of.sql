WITH days AS (
    SELECT unnest(generate_series(DATE '2025-02-01', DATE '2026-10-01', INTERVAL 1 MONTH))::DATE AS as_of_date
), w AS (
    SELECT * FROM wages_monthly JOIN days ON epoch_us(retrieved_at_utc) < epoch_us(as_of_date)
    QUALIFY rank() OVER (PARTITION BY market_id, as_of_date ORDER BY retrieved_at_utc DESC) = 1
), c AS (
    SELECT * FROM cpi_monthly JOIN days ON epoch_us(retrieved_at_utc) < epoch_us(as_of_date)
    QUALIFY rank() OVER (PARTITION BY market_id, as_of_date ORDER BY retrieved_at_utc DESC) = 1
)
SELECT market_id, as_of_date, period, hourly_cao_wage_yoy_pct, cpi_inflation_yoy_pct,
       if(cpi_inflation_yoy_pct > -100,
          round(round((hourly_cao_wage_yoy_pct - cpi_inflation_yoy_pct) * 1e4) * 1e6
                / round((100 + cpi_inflation_yoy_pct) * 1e4)) / 1e4 + 0, NULL) AS real_wage_growth_pct,
       w.is_provisional OR c.is_provisional AS is_provisional
FROM w JOIN c USING (market_id, as_of_date, period)
WHERE hourly_cao_wage_yoy_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, as_of_date ORDER BY period DESC) = 1

-- uses: fct_wages_prices
SELECT market_id, period, hourly_cao_wage_yoy_pct, cpi_inflation_yoy_pct, real_wage_growth_pct, is_provisional,
       greatest(wage_retrieved_at_utc, cpi_retrieved_at_utc) >= TIMESTAMPTZ '2026-09-10 00:00:00+00' AS refreshed
FROM fct_wages_prices

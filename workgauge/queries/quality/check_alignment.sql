-- uses: fct_wages_prices, stored_real_growth
SELECT market_id, period, 'missing_from_mart' AS finding
FROM fct_wages_prices ANTI JOIN stored_real_growth USING (market_id, period)
UNION ALL
SELECT market_id, period, 'only_in_mart'
FROM stored_real_growth ANTI JOIN fct_wages_prices USING (market_id, period)

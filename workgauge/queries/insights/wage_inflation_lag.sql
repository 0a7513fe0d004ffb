-- uses: usable_growth_rates
SELECT market_id, date_diff('month', c.period, w.period) AS lag_months, count(*) AS pair_count,
       if(count(DISTINCT w.rate) > 1 AND count(DISTINCT c.rate) > 1, corr(w.rate, c.rate), NULL) AS correlation
FROM usable_growth_rates w JOIN usable_growth_rates c USING (market_id)
WHERE w.dataset = 'wages' AND c.dataset = 'cpi' AND lag_months BETWEEN 0 AND 18
GROUP BY ALL HAVING pair_count >= 12

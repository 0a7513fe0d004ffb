-- uses: current_series
SELECT a.dataset, a.market_id, a.period, a.level AS figure, b.level AS prior_figure,
       (a.level / nullif(b.level, 0) - 1) * 100 AS calculated_yoy_pct, (b.level = 0) IS TRUE AS zero_base,
       if(a.dataset IN ('wages', 'cpi'), a.headline, NULL) AS published_yoy_pct
FROM current_series a
LEFT JOIN current_series b
  ON a.dataset = b.dataset AND a.market_id = b.market_id AND year(a.period) = year(b.period) + 1
 AND month(a.period) = month(b.period) AND day(a.period) = day(b.period)

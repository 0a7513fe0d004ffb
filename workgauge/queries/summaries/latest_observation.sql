-- uses: current_series
SELECT dataset, market_id, period, headline AS figure, status, retrieved_at_utc,
       date_diff('month', period, max(period) OVER (PARTITION BY dataset)) AS months_behind
FROM current_series
QUALIFY period = max(period) OVER (PARTITION BY dataset, market_id)

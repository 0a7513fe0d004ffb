-- uses: current_series
SELECT dataset, market_id, period, headline AS rate FROM current_series
WHERE dataset IN ('wages', 'cpi') AND day(period) = 1 AND headline > -100 AND headline <= 100

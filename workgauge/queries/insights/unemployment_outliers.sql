-- uses: current_unemployment
WITH changes AS (
    SELECT a.market_id, a.period, a.unemployment_rate_pct,
           round((a.unemployment_rate_pct - b.unemployment_rate_pct) * 1e4) AS move
    FROM current_unemployment a
    JOIN current_unemployment b ON a.market_id = b.market_id AND b.period = a.period - INTERVAL 1 MONTH
    WHERE day(a.period) = 1 AND move IS NOT NULL
), centred AS (
    SELECT *, median(move) OVER (PARTITION BY market_id) AS middle FROM changes
    QUALIFY count(*) OVER (PARTITION BY market_id) >= 12
), scaled AS (
    SELECT *, median(abs(move - middle)) OVER (PARTITION BY market_id) AS spread FROM centred
)
SELECT market_id, period, unemployment_rate_pct, move / 1e4 AS change_pp, middle / 1e4 AS median_change_pp,
       spread / 1e4 AS mad_pp
FROM scaled WHERE abs(move - middle) > 5 * greatest(spread, 1000)

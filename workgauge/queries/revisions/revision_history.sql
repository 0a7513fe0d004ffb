WITH marked AS (
    SELECT *, [unemployed_thousands, unemployment_rate_pct] AS figures,
           figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY market_id, period ORDER BY retrieved_at_utc)
               AS opens
    FROM (SELECT DISTINCT * FROM unemployment_monthly)
), numbered AS (
    SELECT *, count(if(opens, 1, NULL)) OVER (PARTITION BY market_id, period ORDER BY retrieved_at_utc)
               AS version_number
    FROM marked
)
SELECT market_id, period, version_number, unemployed_thousands, unemployment_rate_pct,
       min(retrieved_at_utc) AS valid_from,
       lead(min(retrieved_at_utc)) OVER (PARTITION BY market_id, period ORDER BY version_number) AS valid_to,
       count(*) AS deliveries_seen
FROM numbered GROUP BY market_id, period, version_number, unemployed_thousands, unemployment_rate_pct

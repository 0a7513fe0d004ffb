-- uses: fct_vacancies
WITH v AS (
    SELECT DISTINCT market_id, quarter_end, round(unfilled_vacancies_thousands * 1e4) AS units FROM vacancies_quarterly
    WHERE retrieved_at_utc < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1
), u AS (
    SELECT DISTINCT market_id, period, round(unemployed_thousands * 1e4) AS units FROM unemployment_monthly
    WHERE retrieved_at_utc < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC) = 1
), earlier AS (
    SELECT v.market_id, quarter_end, round(v.units * 1e4 / nullif(u.units, 0)) AS cents
    FROM v JOIN u ON u.market_id = v.market_id AND period = make_date(year(quarter_end), month(quarter_end), 1)
)
SELECT market_id, quarter_end, cents / 100 + 0 AS stored_tightness,
       vacancies_per_100_unemployed AS recomputed_tightness
FROM earlier JOIN fct_vacancies USING (market_id, quarter_end)
WHERE unemployed_thousands != 0
  AND abs(cents - round(unfilled_vacancies_thousands * 1e4) * 1e4 / round(unemployed_thousands * 1e4)) > 1

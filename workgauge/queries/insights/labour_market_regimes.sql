-- uses: fct_vacancies, fct_wages_prices
WITH classed AS (
    SELECT quarter_end, tightness_direction_qoq AS direction, v.is_provisional OR w.is_provisional AS flagged,
           CASE WHEN real_wage_growth_pct >= 0 THEN 'Non-negative' WHEN real_wage_growth_pct < 0 THEN 'Negative'
                ELSE 'not_available' END AS outcome,
           count(*) OVER (PARTITION BY quarter_end) AS overall
    FROM fct_vacancies v
    LEFT JOIN fct_wages_prices w
      ON w.market_id = v.market_id AND period = make_date(calendar_year, month(quarter_end), 1)
)
SELECT quarter_end, coalesce(direction, 'all') AS tightness_direction_qoq, coalesce(outcome, 'all') AS wage_outcome,
       count(*) AS markets, count(if(flagged, 1, NULL)) AS provisional_markets,
       count(*) / max(overall) AS market_share
FROM classed GROUP BY quarter_end, CUBE (direction, outcome)

WITH ends AS (
    SELECT market_id, period, first(w ORDER BY retrieved_at_utc) AS a, last(w ORDER BY retrieved_at_utc) AS z
    FROM wages_monthly w GROUP BY market_id, period
), moves AS (
    SELECT market_id, period, round((z.hourly_cao_wage_yoy_pct - a.hourly_cao_wage_yoy_pct) * 1e4) AS units
    FROM ends WHERE a.status = 'provisional' AND z.status = 'final'
)
SELECT coalesce(sector_code, 'unknown') AS sector_code, year(period) AS calendar_year, count(*) AS figures,
       count(if(units > 0, 1, NULL)) AS revised_up, count(if(units < 0, 1, NULL)) AS revised_down,
       round(sum(units) / count(*)) / 1e4 + 0 AS mean_revision_pp,
       round(sum(abs(units)) / count(*)) / 1e4 AS mean_abs_revision_pp, max(abs(units)) / 1e4 AS max_abs_revision_pp
FROM moves LEFT JOIN markets USING (market_id) WHERE units IS NOT NULL GROUP BY 1, 2

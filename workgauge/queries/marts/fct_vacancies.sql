-- uses: current_vacancies, current_unemployment
WITH pairs AS (
    SELECT v.*, u, round(v.unfilled_vacancies_thousands * 1e4) AS jobs,
           round(jobs * 1e4 / nullif(round(u.unemployed_thousands * 1e4), 0)) AS cents
    FROM current_vacancies v
    LEFT JOIN current_unemployment u
      ON u.market_id = v.market_id AND u.period = make_date(year(v.quarter_end), month(v.quarter_end), 1)
)
SELECT a.market_id, a.quarter_end, year(a.quarter_end) AS calendar_year,
       quarter(a.quarter_end) AS calendar_quarter, a.source_period AS vacancy_source_period,
       a.unfilled_vacancies_thousands, a.u.period AS unemployment_period,
       a.u.source_period AS unemployment_source_period, a.u.unemployed_thousands, a.u.unemployment_rate_pct,
       a.cents / 100 + 0 AS vacancies_per_100_unemployed, a.status, a.source_status, a.is_provisional,
       a.retrieved_at_utc AS vacancy_retrieved_at_utc, a.u.retrieved_at_utc AS unemployment_retrieved_at_utc,
       round((a.jobs - b.jobs) * 1e4 / nullif(b.jobs, 0)) / 100 + 0 AS vacancy_growth_qoq_pct,
       (a.cents - b.cents) / 100 + 0 AS tightness_change_qoq,
       if(b.cents IS NULL, 'not_available',
          ['looser', 'unchanged', 'tighter'][2 + coalesce(sign(a.cents - b.cents), 0)]) AS tightness_direction_qoq
FROM pairs a ASOF LEFT JOIN pairs b ON a.market_id = b.market_id AND a.quarter_end > b.quarter_end

-- uses: current_unemployment, current_vacancies, current_wages, current_cpi
WITH all_dates AS (
    SELECT market_id, period FROM current_unemployment
    UNION SELECT market_id, quarter_end FROM current_vacancies
    UNION SELECT market_id, period FROM current_wages
    UNION SELECT market_id, period FROM current_cpi
), months AS (
    SELECT market_id, unnest(generate_series(date_trunc('month', opening), closing, INTERVAL 1 MONTH))::DATE AS m
    FROM (SELECT market_id, min(period) AS opening FROM current_unemployment GROUP BY ALL)
    JOIN (SELECT market_id, max(period) AS closing FROM all_dates GROUP BY ALL) USING (market_id)
)
SELECT market_id, m AS month_start, year(m) AS calendar_year, month(m) AS month_number,
       monthname(m) AS month_name, quarter(m) AS calendar_quarter, left(m::VARCHAR, 7) AS year_month,
       month(m) % 3 = 0 AS is_quarter_end_month,
       (date_trunc('quarter', m) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
FROM months

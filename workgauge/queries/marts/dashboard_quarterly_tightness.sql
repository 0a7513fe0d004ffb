-- uses: fct_vacancies
SELECT market_id, quarter_end, make_date(calendar_year, month(quarter_end), 1) AS quarter_month_start,
       COLUMNS('^calendar_|_thousands$|_rate_pct$|_per_100_|_qoq'), status, is_provisional
FROM fct_vacancies

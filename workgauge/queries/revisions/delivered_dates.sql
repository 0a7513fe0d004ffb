SELECT 'unemployment' AS dataset, market_id, retrieved_at_utc, period AS day FROM unemployment_monthly
UNION ALL SELECT 'vacancies' AS dataset, market_id, retrieved_at_utc, quarter_end AS day FROM vacancies_quarterly
UNION ALL SELECT 'wages' AS dataset, market_id, retrieved_at_utc, period AS day FROM wages_monthly
UNION ALL SELECT 'cpi' AS dataset, market_id, retrieved_at_utc, period AS day FROM cpi_monthly

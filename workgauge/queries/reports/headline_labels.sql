-- uses: dashboard_kpis
SELECT market_id, strftime(unemployment_period, '%b %Y') AS unemployment_period_label,
       strftime(vacancy_period, '%b %Y') AS vacancy_period_label,
       strftime(wage_price_period, '%b %Y') AS wage_price_period_label,
       'Vacancies: ' || vacancy_status || ' · ' || vacancy_period_label AS vacancy_status_label,
       'Wages: ' || wage_status || ' · CPI: ' || cpi_status || ' · ' || wage_price_period_label
           AS wage_price_status_label,
       tightness_direction_qoq AS latest_tightness_direction,
       concat_ws(' | ', 'Unemployment ' || unemployment_period_label, vacancy_status_label, wage_price_status_label)
           AS report_status_note
FROM dashboard_kpis

-- uses: dashboard_kpis
SELECT market_id, unemployment_rate_pct / 100 AS latest_unemployment_rate,
       unemployed_thousands AS latest_unemployed_thousands,
       vacancies_per_100_unemployed AS latest_vacancies_per_100_unemployed,
       unfilled_vacancies_thousands AS latest_unfilled_vacancies_thousands,
       hourly_cao_wage_yoy_pct / 100 AS latest_nominal_wage_growth,
       cpi_inflation_yoy_pct / 100 AS latest_cpi_inflation, real_wage_growth_pct / 100 AS latest_real_wage_growth,
       real_wage_growth_pct >= 0 AS real_growth_non_negative, vacancy_is_provisional, wage_price_is_provisional
FROM dashboard_kpis

-- uses: selected_months, selected_quarters, dashboard_kpis
SELECT selection_id, 'monthly' AS report_part, period, market_id, unemployment_rate_pct, real_wage_growth_pct,
       NULL::DOUBLE AS vacancies_per_100_unemployed
FROM selected_months
UNION ALL
SELECT selection_id, 'quarterly', quarter_end, market_id, unemployment_rate_pct, NULL, vacancies_per_100_unemployed
FROM selected_quarters
UNION ALL
SELECT selection_id, 'headline', unemployment_period, market_id, unemployment_rate_pct, real_wage_growth_pct,
       vacancies_per_100_unemployed
FROM report_selections JOIN dashboard_kpis USING (market_id)

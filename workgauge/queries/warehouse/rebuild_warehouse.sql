-- uses: rebuilt_unemployment as unemployment_monthly, rebuilt_vacancies as vacancies_quarterly
-- uses: rebuilt_wages as wages_monthly, rebuilt_cpi as cpi_monthly, dashboard_kpis, quality_gate
SELECT k.*, checks_failed FROM dashboard_kpis k JOIN quality_gate USING (market_id)

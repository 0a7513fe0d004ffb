-- uses: agg_wages_prices_annual
SELECT calendar_year, count(*) AS markets, count(if(avg_real_wage_growth_pct > 0, 1, NULL)) AS markets_ahead,
       count(if(avg_real_wage_growth_pct < 0, 1, NULL)) AS markets_behind,
       sum(months_observed)::BIGINT AS months_observed, max(includes_provisional_data) AS includes_provisional_data
FROM agg_wages_prices_annual GROUP BY ALL

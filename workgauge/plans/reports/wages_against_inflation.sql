-- In which years did wages beat inflation, and in how many markets?
SELECT
    calendar_year,
    count(*) AS markets,
    count_if(avg_real_wage_growth_pct > 0) AS markets_ahead,
    count_if(avg_real_wage_growth_pct < 0) AS markets_behind,
    sum(months_observed) AS months_observed,
    bool_or(includes_provisional_data) AS includes_provisional_data
FROM agg_wages_prices_annual
GROUP BY calendar_year
ORDER BY calendar_year;

-- uses: fct_vacancies
WITH RECURSIVE within(inner_id, outer_id) AS (
    SELECT area_id, area_id FROM areas
    UNION SELECT inner_id, parent_area_id FROM within JOIN areas ON area_id = outer_id
)
SELECT a.area_id, quarter_end, area_level, count(*) AS markets,
       sum(round(v.unfilled_vacancies_thousands * 1e4)) / 1e4 AS unfilled_vacancies_thousands,
       sum(round(v.unemployed_thousands * 1e4)) / 1e4 AS unemployed_thousands,
       100 * sum(v.unfilled_vacancies_thousands) / nullif(sum(v.unemployed_thousands), 0)
           AS vacancies_per_100_unemployed
FROM fct_vacancies v
JOIN markets m USING (market_id)
JOIN within ON inner_id = m.area_id
JOIN areas a ON a.area_id = outer_id
WHERE v.unfilled_vacancies_thousands >= 0 AND v.unemployed_thousands >= 0 AND sector_code IS DISTINCT FROM 'SALL  '
GROUP BY ALL

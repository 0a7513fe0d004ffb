-- uses: dashboard_monthly_trends, dashboard_quarterly_tightness, dashboard_kpis
WITH lines(extract_name, market_id, fields) AS (
    SELECT 'dim_month', market_id, to_json(m) ->> '$.*' FROM dim_month m
    UNION ALL
    SELECT 'monthly_trends', market_id, to_json(m) ->> '$.*' FROM dashboard_monthly_trends m
    UNION ALL
    SELECT 'quarterly_tightness', market_id, to_json(m) ->> '$.*' FROM dashboard_quarterly_tightness m
    UNION ALL
    SELECT 'headline_kpis', market_id, to_json(m) ->> '$.*' FROM dashboard_kpis m
), extracts(extract_name, width) AS (
    VALUES ('dim_month', 9), ('monthly_trends', 16), ('quarterly_tightness', 14), ('headline_kpis', 17)
)
SELECT extract_name, count(market_id) AS row_count, width::BIGINT AS column_count,
       count(DISTINCT market_id) AS markets,
       coalesce(sum(len([1 FOR f IN fields IF coalesce(f, '') = ''])), 0)::BIGINT AS empty_fields
FROM extracts LEFT JOIN lines USING (extract_name) GROUP BY ALL

-- uses: months_in_selected_years
SELECT selection_id, class AS real_wage_direction, market_id, count(*) AS month_count,
       (sum(count(*)) OVER (PARTITION BY selection_id))::BIGINT AS months_with_data,
       month_count / months_with_data AS month_share
FROM months_in_selected_years WHERE class IS NOT NULL GROUP BY selection_id, class, market_id

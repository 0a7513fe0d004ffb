SELECT market_id, quarter_end, figures[1] AS first_thousands, times[1] AS first_retrieved_at_utc,
       figures[-1] AS latest_thousands, times[-1] AS latest_retrieved_at_utc,
       list_min(figures) AS min_thousands, list_max(figures) AS max_thousands
FROM (
    SELECT market_id, quarter_end, list(unfilled_vacancies_thousands ORDER BY retrieved_at_utc) AS figures,
           list(retrieved_at_utc ORDER BY retrieved_at_utc) AS times
    FROM vacancies_quarterly WHERE status = 'final' AND unfilled_vacancies_thousands IS NOT NULL GROUP BY ALL
)
WHERE list_unique(figures) > 1

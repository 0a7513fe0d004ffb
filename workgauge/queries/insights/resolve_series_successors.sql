WITH RECURSIVE trail(market_id, visited, next_id) AS (
    SELECT market_id, [market_id], successor_id FROM markets
    UNION ALL
    SELECT t.market_id, list_append(visited, next_id), m.successor_id
    FROM trail t JOIN markets m ON m.market_id = next_id
    WHERE NOT list_contains(visited, next_id)
)
SELECT market_id,
       CASE WHEN next_id IS NULL THEN if(len(visited) = 1, 'unreplaced', 'replaced')
            WHEN list_contains(visited, next_id) THEN 'circular' ELSE 'dangling' END AS outcome,
       if(next_id IS NULL, visited[-1], NULL) AS final_market_id,
       if(next_id IS NULL, len(visited) - 1, NULL) AS hops
FROM trail
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY market_id)

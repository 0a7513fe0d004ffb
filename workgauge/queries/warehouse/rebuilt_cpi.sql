-- uses: transform_cpi
SELECT * EXCLUDE snapshot_id FROM transform_cpi WHERE market_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY retrieved_at_utc DESC, snapshot_id DESC) = 1

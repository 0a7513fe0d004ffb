-- uses: checked_records, rejected_snapshots
SELECT *, label = 'Voorlopig' AS is_provisional, if(is_provisional, 'provisional', 'final') AS status
FROM checked_records ANTI JOIN rejected_snapshots USING (snapshot_id) WHERE kept

-- Hashed trips without a ledger row for their hash, and ledger rows whose trip is gone.
SELECT 'trip_without_ledger_row' AS problem, t.id AS trip_id, t.tx_hash AS hash, CAST(NULL AS VARCHAR) AS ledger_id, t.created_at
FROM trips t
WHERE t.tx_hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tx_ledger l WHERE l.hash = t.tx_hash AND l.trip_id = t.id)
UNION ALL
SELECT 'ledger_row_without_trip', l.trip_id, l.hash, l.id, l.created_at
FROM tx_ledger l WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.id = l.trip_id)

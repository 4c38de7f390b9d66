-- The hash that each trip can be verified by: its own, one that the ledger holds for it, or a new one.
WITH claims AS (
  SELECT l.hash, 0 AS rank, l.id AS key, l.trip_id FROM tx_ledger l JOIN trips t ON t.id = l.trip_id
  UNION ALL SELECT tx_hash, 1, id, id FROM trips
), owners AS (
  SELECT hash, trip_id, rank FROM claims WHERE hash <> ''
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY rank, key) = 1
), found AS (
  SELECT t.id, t.tx_hash, EXISTS (SELECT 1 FROM owners o WHERE o.hash = t.tx_hash AND o.trip_id = t.id) AS kept,
         (SELECT min(o.hash) FROM owners o WHERE o.trip_id = t.id) AS smallest
  FROM trips t
), named AS (
  SELECT id, CASE WHEN kept THEN 'kept' WHEN smallest IS NOT NULL THEN 'restored' ELSE 'new' END AS outcome,
         CASE WHEN kept THEN tx_hash ELSE COALESCE(smallest, sha256(id || ':0')) END AS tx_hash
  FROM found
)
SELECT n.*, NOT EXISTS (SELECT 1 FROM tx_ledger l WHERE l.hash = n.tx_hash AND l.trip_id = n.id) AS ledger_added
FROM named n

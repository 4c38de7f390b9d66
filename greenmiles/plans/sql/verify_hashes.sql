-- Bulk hash verification against the ledger: found, trip fields, equivalents, masked commuter.
WITH h AS (
  SELECT tx_hash AS hash FROM trips WHERE tx_hash IS NOT NULL UNION SELECT hash FROM tx_ledger WHERE hash IS NOT NULL
), hit AS (
  SELECT l.hash, arg_min(struct_pack(trip_id := t.id, mode := t.mode, distance_km := t.distance_km,
           co2_saved_kg := t.co2_saved_kg, created_at := t.created_at,
           has_photo_proof := COALESCE(t.has_photo_proof, false), commuter_id := t.commuter_id), l.id) AS t
  FROM tx_ledger l JOIN trips t ON t.id = l.trip_id GROUP BY l.hash
), j AS (
  SELECT h.hash, hit.t, greatest(0.0, COALESCE(hit.t.co2_saved_kg, 0.0)) AS x FROM h LEFT JOIN hit ON hit.hash = h.hash
)
SELECT hash, t IS NOT NULL AS found, t.trip_id, t.mode, t.distance_km, t.co2_saved_kg, t.created_at, t.has_photo_proof,
       CASE WHEN t IS NOT NULL THEN substr(t.commuter_id, 1, 4) || '...' END AS commuter_masked,
       CASE WHEN t IS NOT NULL THEN (CAST((floor(((x / 21.0) * 1000.0)) + CASE WHEN (((x / 21.0) * 1000.0) - floor(((x / 21.0) * 1000.0))) > 0.5 OR ((((x / 21.0) * 1000.0) - floor(((x / 21.0) * 1000.0))) = 0.5 AND (((((x / 21.0) * 134217729.0) - (((x / 21.0) * 134217729.0) - (x / 21.0))) * 1000.0 - ((x / 21.0) * 1000.0)) + ((x / 21.0) - (((x / 21.0) * 134217729.0) - (((x / 21.0) * 134217729.0) - (x / 21.0)))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 1000.0) END AS trees_planted, CASE WHEN t IS NOT NULL THEN CAST((floor(((x / 0.008) * 1.0)) + CASE WHEN (((x / 0.008) * 1.0) - floor(((x / 0.008) * 1.0))) > 0.5 OR ((((x / 0.008) * 1.0) - floor(((x / 0.008) * 1.0))) = 0.5 AND (((((x / 0.008) * 134217729.0) - (((x / 0.008) * 134217729.0) - (x / 0.008))) * 1.0 - ((x / 0.008) * 1.0)) + ((x / 0.008) - (((x / 0.008) * 134217729.0) - (((x / 0.008) * 134217729.0) - (x / 0.008)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) END AS phone_charges, CASE WHEN t IS NOT NULL THEN (CAST((floor(((x / 0.192) * 10.0)) + CASE WHEN (((x / 0.192) * 10.0) - floor(((x / 0.192) * 10.0))) > 0.5 OR ((((x / 0.192) * 10.0) - floor(((x / 0.192) * 10.0))) = 0.5 AND (((((x / 0.192) * 134217729.0) - (((x / 0.192) * 134217729.0) - (x / 0.192))) * 10.0 - ((x / 0.192) * 10.0)) + ((x / 0.192) - (((x / 0.192) * 134217729.0) - (((x / 0.192) * 134217729.0) - (x / 0.192)))) * 10.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 10.0) END AS km_driving_avoided, CASE WHEN t IS NOT NULL THEN CAST((floor(((x / 0.05) * 1.0)) + CASE WHEN (((x / 0.05) * 1.0) - floor(((x / 0.05) * 1.0))) > 0.5 OR ((((x / 0.05) * 1.0) - floor(((x / 0.05) * 1.0))) = 0.5 AND (((((x / 0.05) * 134217729.0) - (((x / 0.05) * 134217729.0) - (x / 0.05))) * 1.0 - ((x / 0.05) * 1.0)) + ((x / 0.05) - (((x / 0.05) * 134217729.0) - (((x / 0.05) * 134217729.0) - (x / 0.05)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) END AS plastic_bottles_recycled, CASE WHEN t IS NOT NULL THEN CAST((floor(((x / 0.01) * 1.0)) + CASE WHEN (((x / 0.01) * 1.0) - floor(((x / 0.01) * 1.0))) > 0.5 OR ((((x / 0.01) * 1.0) - floor(((x / 0.01) * 1.0))) = 0.5 AND (((((x / 0.01) * 134217729.0) - (((x / 0.01) * 134217729.0) - (x / 0.01))) * 1.0 - ((x / 0.01) * 1.0)) + ((x / 0.01) - (((x / 0.01) * 134217729.0) - (((x / 0.01) * 134217729.0) - (x / 0.01)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) END AS led_bulb_hours
FROM j

-- First page (10 rows) of each commuter's trips, newest first.
SELECT * FROM (
  SELECT commuter_id,
         CAST(row_number() OVER (PARTITION BY commuter_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
         id, mode, distance_km, co2_saved_kg, points_earned, tx_hash, city, created_at
  FROM trips
) WHERE position <= 10

-- Every trip of each employer's commuters, newest first.
SELECT c.employer_id, t.id AS trip_id,
       row_number() OVER (PARTITION BY c.employer_id ORDER BY t.created_at DESC, t.id DESC) AS position,
       u.name, t.mode, t.distance_km, t.co2_saved_kg, t.tx_hash, t.created_at
FROM trips t JOIN commuters c ON c.id = t.commuter_id AND c.employer_id IS NOT NULL
JOIN users u ON u.id = c.user_id

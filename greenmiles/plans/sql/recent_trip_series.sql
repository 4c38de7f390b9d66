-- Each commuter's seven latest trip CO2 values, oldest first.
SELECT commuter_id, list(co2_saved_kg ORDER BY created_at, id) AS co2_series FROM (
  SELECT *, row_number() OVER (PARTITION BY commuter_id ORDER BY created_at DESC, id DESC) AS rn FROM trips
) WHERE rn <= 7 GROUP BY commuter_id

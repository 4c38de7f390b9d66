-- Trips and CO2 per UTC hour; the busiest hour (earliest on ties) is the peak.
WITH h AS (
  SELECT strftime(timezone('UTC', created_at), '%H') AS hour, COUNT(*) AS trips,
         CAST(COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS DOUBLE) / 1000 AS co2_saved_kg
  FROM trips GROUP BY hour
)
SELECT hour, trips, co2_saved_kg, row_number() OVER (ORDER BY trips DESC, hour) = 1 AS is_peak FROM h

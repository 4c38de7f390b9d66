-- Per UTC date and trip city: CO2, trips and a mode -> trip-count map (empty for the null city).
WITH dcm AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, city, mode,
         COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS g, COUNT(*) AS n
  FROM trips GROUP BY ALL
)
SELECT date, city, CAST(SUM(g) AS DOUBLE) / 1000 AS total_co2_kg, SUM(n) AS total_trips,
       CASE WHEN city IS NULL THEN MAP([]::VARCHAR[], []::BIGINT[]) ELSE map(list(mode), list(n)) END AS modal_share
FROM dcm GROUP BY date, city

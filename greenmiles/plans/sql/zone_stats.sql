-- CO2, trips and most frequent mode per trip city; trips without a city are dropped.
WITH cm AS (
  SELECT city, mode, COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS g, COUNT(*) AS n
  FROM trips WHERE city IS NOT NULL AND city <> '' GROUP BY city, mode
)
SELECT city AS zone, CAST(SUM(g) AS DOUBLE) / 1000 AS co2_saved_kg, SUM(n) AS trips,
       arg_min(mode, (-n, mode)) AS top_mode
FROM cm GROUP BY city

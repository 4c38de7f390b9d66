-- Trip cities ranked by CO2; null and '' are their own groups.
WITH cm AS (
  SELECT city, mode, COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS g, COUNT(*) AS n
  FROM trips GROUP BY city, mode
), s AS (
  SELECT city, SUM(g) AS g, SUM(n) AS trips, arg_min(mode, (-n, mode)) AS top_mode FROM cm GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY g DESC, city ASC NULLS LAST) AS INTEGER) AS rank, city,
       CAST(g AS DOUBLE) / 1000 AS co2_saved_kg, trips, CASE WHEN city IS NULL THEN NULL ELSE top_mode END AS top_mode
FROM s

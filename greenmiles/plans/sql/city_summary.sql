-- CO2, trips and distinct commuters per commuter home city, plus the 'All' row.
WITH j AS (
  SELECT c.city, t.commuter_id, CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g
  FROM trips t JOIN commuters c ON c.id = t.commuter_id
)
SELECT city, false AS is_total, CAST(COALESCE(SUM(g), 0) AS DOUBLE) / 1000 AS co2_saved_kg,
       COUNT(*) AS trips, COUNT(DISTINCT commuter_id) AS commuters
FROM j GROUP BY city
UNION ALL
SELECT 'All', true, CAST(COALESCE(SUM(g), 0) AS DOUBLE) / 1000, COUNT(*), COUNT(DISTINCT commuter_id) FROM j

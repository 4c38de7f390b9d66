-- Top ten employers by CO2, overall and within each employer city.
WITH e AS (
  SELECT m.id AS employer_id, m.name, m.city,
         CAST(COALESCE(SUM(CAST(round(t.co2_saved_kg * 1000) AS BIGINT)), 0) AS BIGINT) AS g, COUNT(*) AS trips
  FROM trips t JOIN commuters c ON c.id = t.commuter_id JOIN employers m ON m.id = c.employer_id
  GROUP BY m.id, m.name, m.city
), s AS (
  SELECT 'All' AS scope, true AS is_total, * FROM e
  UNION ALL
  SELECT city, false, * FROM e WHERE city IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY scope, is_total ORDER BY g DESC, employer_id) AS rank FROM s
)
SELECT scope, is_total, CAST(rank AS INTEGER) AS rank, employer_id, name,
       CAST(g AS DOUBLE) / 1000 AS co2_saved_kg, trips
FROM r WHERE rank <= 10

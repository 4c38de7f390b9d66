-- Per UTC day of the report window: CO2, trips, distinct commuters and the top trip city.
WITH t AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, city, commuter_id,
         CAST(round(co2_saved_kg * 1000) AS BIGINT) AS g
  FROM trips
), days AS (
  SELECT CAST(x AS DATE) AS d FROM range(DATE '2025-10-01', DATE '2026-01-27', INTERVAL 1 DAY) r(x)
), tot AS (
  SELECT d, COALESCE(SUM(g), 0) AS g, COUNT(*) AS trips, COUNT(DISTINCT commuter_id) AS commuters FROM t GROUP BY d
), cg AS (
  SELECT d, city, COALESCE(SUM(g), 0) AS g FROM t GROUP BY d, city
), top AS (
  SELECT d, city FROM (
    SELECT d, city, row_number() OVER (PARTITION BY d ORDER BY g DESC, city ASC NULLS LAST) AS rn FROM cg
  ) WHERE rn = 1
)
SELECT days.d AS day, CAST(COALESCE(tot.g, 0) AS DOUBLE) / 1000 AS co2_saved_kg,
       COALESCE(tot.trips, 0) AS trips, COALESCE(tot.commuters, 0) AS commuters,
       CASE WHEN top.city IS NULL OR top.city = '' THEN 'Bengaluru' ELSE top.city END AS top_city
FROM days LEFT JOIN tot ON tot.d = days.d LEFT JOIN top ON top.d = days.d

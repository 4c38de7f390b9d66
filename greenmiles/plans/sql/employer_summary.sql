-- Per employer and time range: CO2, trips, distinct commuters and percent of the 500 kg target.
WITH r(time_range, start_ts) AS (
  VALUES ('all', TIMESTAMP '1970-01-01 00:00:00'), ('this_month', TIMESTAMP '2026-01-01 00:00:00'),
         ('this_week', TIMESTAMP '2026-01-19 00:00:00')
), t AS (
  SELECT r.time_range, c.employer_id, t.commuter_id, CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g
  FROM trips t JOIN commuters c ON c.id = t.commuter_id
  JOIN r ON timezone('UTC', t.created_at) >= r.start_ts
), a AS (
  SELECT employer_id, time_range, COALESCE(SUM(g), 0) AS g, COUNT(*) AS trips,
         COUNT(DISTINCT commuter_id) AS commuters
  FROM t GROUP BY employer_id, time_range
)
SELECT e.id AS employer_id, r.time_range, CAST(COALESCE(a.g, 0) AS DOUBLE) / 1000 AS co2_saved_kg,
       COALESCE(a.trips, 0) AS trips, COALESCE(a.commuters, 0) AS commuters,
       CAST(least(100, floor(CAST(COALESCE(a.g, 0) AS DOUBLE) / 1000 / 500 * 100)) AS INTEGER) AS percent
FROM employers e CROSS JOIN r LEFT JOIN a ON a.employer_id = e.id AND a.time_range = r.time_range

-- Every commuter with trips per employer and time range, ranked by CO2.
WITH r(time_range, start_ts) AS (
  VALUES ('all', TIMESTAMP '1970-01-01 00:00:00'), ('this_month', TIMESTAMP '2026-01-01 00:00:00'),
         ('this_week', TIMESTAMP '2026-01-19 00:00:00')
), t AS (
  SELECT r.time_range, c.employer_id, t.commuter_id, u.name, c.badge, t.mode, t.created_at, t.id,
         CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g, COALESCE(t.points_earned, 0) AS p
  FROM trips t JOIN commuters c ON c.id = t.commuter_id AND c.employer_id IS NOT NULL
  JOIN users u ON u.id = c.user_id
  JOIN r ON timezone('UTC', t.created_at) >= r.start_ts
), latest AS (
  SELECT employer_id, time_range, commuter_id, mode FROM (
    SELECT *, row_number() OVER (PARTITION BY employer_id, time_range, commuter_id ORDER BY created_at DESC, id DESC) AS rn FROM t
  ) WHERE rn = 1
), a AS (
  SELECT employer_id, time_range, commuter_id, any_value(name) AS name, any_value(badge) AS badge,
         COALESCE(SUM(g), 0) AS g, CAST(SUM(p) AS BIGINT) AS points
  FROM t GROUP BY employer_id, time_range, commuter_id
)
SELECT a.employer_id, a.time_range,
       CAST(row_number() OVER (PARTITION BY a.employer_id, a.time_range ORDER BY a.g DESC, a.commuter_id) AS INTEGER) AS rank,
       a.commuter_id, a.name, l.mode, CAST(a.g AS DOUBLE) / 1000 AS co2_saved_kg, a.points, a.badge
FROM a JOIN latest l USING (employer_id, time_range, commuter_id)

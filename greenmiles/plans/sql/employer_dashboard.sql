-- One row per employer and time range: summary, target progress, modal share and five leading commuters.
WITH r(time_range, start_ts) AS (
  VALUES ('all', TIMESTAMP '1970-01-01 00:00:00'), ('this_month', TIMESTAMP '2026-01-01 00:00:00'),
         ('this_week', TIMESTAMP '2026-01-19 00:00:00')
), t AS (
  SELECT r.time_range, c.employer_id, c.user_id, t.commuter_id, t.mode,
         CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g, COALESCE(t.points_earned, 0) AS p
  FROM trips t JOIN commuters c ON c.id = t.commuter_id
  JOIN r ON timezone('UTC', t.created_at) >= r.start_ts
), a AS (
  SELECT employer_id, time_range, COALESCE(SUM(g), 0) AS g, COUNT(*) AS trips, COUNT(DISTINCT commuter_id) AS commuters
  FROM t GROUP BY employer_id, time_range
), ms AS (
  SELECT employer_id, time_range, map(list(mode), list(n)) AS modal_share
  FROM (SELECT employer_id, time_range, mode, COUNT(*) AS n FROM t GROUP BY employer_id, time_range, mode)
  GROUP BY employer_id, time_range
), pc AS (
  SELECT t.employer_id, t.time_range, t.commuter_id, u.name, COALESCE(SUM(t.g), 0) AS g, CAST(SUM(t.p) AS BIGINT) AS points
  FROM t JOIN users u ON u.id = t.user_id
  GROUP BY t.employer_id, t.time_range, t.commuter_id, u.name
), ld AS (
  SELECT employer_id, time_range,
         list(struct_pack(commuter_id := commuter_id, name := name, co2_saved_kg := CAST(g AS DOUBLE) / 1000, points := points) ORDER BY rn) AS leaders
  FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, time_range ORDER BY g DESC, commuter_id) AS rn FROM pc)
  WHERE rn <= 5 GROUP BY employer_id, time_range
)
SELECT e.id AS employer_id, r.time_range, CAST(COALESCE(a.g, 0) AS DOUBLE) / 1000 AS co2_saved_kg,
       COALESCE(a.trips, 0) AS trips, COALESCE(a.commuters, 0) AS commuters,
       CAST(least(100, floor(CAST(COALESCE(a.g, 0) AS DOUBLE) / 1000 / 500 * 100)) AS INTEGER) AS percent,
       COALESCE(ms.modal_share, MAP([]::VARCHAR[], []::BIGINT[])) AS modal_share,
       COALESCE(ld.leaders, []) AS leaders
FROM employers e CROSS JOIN r
LEFT JOIN a ON a.employer_id = e.id AND a.time_range = r.time_range
LEFT JOIN ms ON ms.employer_id = e.id AND ms.time_range = r.time_range
LEFT JOIN ld ON ld.employer_id = e.id AND ld.time_range = r.time_range

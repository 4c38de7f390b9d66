-- Streak and shields per commuter and distinct UTC trip day, by a recursive fold in day order.
WITH RECURSIVE d AS (
  SELECT DISTINCT commuter_id, CAST(timezone('UTC', created_at) AS DATE) AS day FROM trips
), n AS (
  SELECT commuter_id, day, row_number() OVER (PARTITION BY commuter_id ORDER BY day) AS i FROM d
), s(commuter_id, i, day, streak, shields, shield_used, shield_awarded) AS (
  SELECT commuter_id, i, day, 1, 0, false, false FROM n WHERE i = 1
  UNION ALL
  SELECT n.commuter_id, n.i, n.day,
         CASE WHEN n.day - s.day = 1 OR s.shields > 0 THEN s.streak + 1 ELSE 1 END,
         s.shields - CASE WHEN n.day - s.day > 1 AND s.shields > 0 THEN 1 ELSE 0 END
                   + CASE WHEN (n.day - s.day = 1 OR s.shields > 0) AND (s.streak + 1) % 7 = 0 THEN 1 ELSE 0 END,
         n.day - s.day > 1 AND s.shields > 0,
         (n.day - s.day = 1 OR s.shields > 0) AND (s.streak + 1) % 7 = 0
  FROM s JOIN n ON n.commuter_id = s.commuter_id AND n.i = s.i + 1
)
SELECT commuter_id, day AS trip_day, CAST(streak AS INTEGER) AS streak, CAST(shields AS INTEGER) AS shields,
       shield_used, shield_awarded
FROM s

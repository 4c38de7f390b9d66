-- Monday 08:00 digest: last week's trips, CO2 (2 dp), company rank and message text.
WITH a AS (
  SELECT * FROM commuters WHERE COALESCE(is_active, true)
), rk AS (
  SELECT id, CASE WHEN employer_id IS NULL OR total_co2_saved_kg IS NULL THEN 1
                  ELSE rank() OVER (PARTITION BY employer_id ORDER BY total_co2_saved_kg DESC NULLS LAST) END AS rnk
  FROM a
), w AS (
  SELECT commuter_id, COUNT(*) AS trip_count, SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)) AS g
  FROM trips WHERE timezone('UTC', created_at) >= TIMESTAMP '2026-01-19 00:00:00' GROUP BY commuter_id
), d AS (
  SELECT a.id AS commuter_id, u.name, w.trip_count, (CAST((floor(((CAST(g AS DOUBLE) / 1000) * 100.0)) + CASE WHEN (((CAST(g AS DOUBLE) / 1000) * 100.0) - floor(((CAST(g AS DOUBLE) / 1000) * 100.0))) > 0.5 OR ((((CAST(g AS DOUBLE) / 1000) * 100.0) - floor(((CAST(g AS DOUBLE) / 1000) * 100.0))) = 0.5 AND (((((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (CAST(g AS DOUBLE) / 1000))) * 100.0 - ((CAST(g AS DOUBLE) / 1000) * 100.0)) + ((CAST(g AS DOUBLE) / 1000) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (CAST(g AS DOUBLE) / 1000)))) * 100.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS co2_kg, CAST(rk.rnk AS BIGINT) AS rank
  FROM a JOIN users u ON u.id = a.user_id JOIN w ON w.commuter_id = a.id JOIN rk ON rk.id = a.id
  WHERE COALESCE(a.notify_enabled, true) AND COALESCE(a.notify_hour, 8) = 8
)
SELECT commuter_id, name, trip_count, co2_kg, rank,
       'Last week: ' || trip_count || ' trips, ' || regexp_replace(printf('%.2f', co2_kg), '\.?0+$', '') ||
       'kg saved 🌍 — you''re #' || rank || ' in your company!' AS message
FROM d

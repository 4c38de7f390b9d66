-- Running lifetime CO2 and points after each stored trip, from an empty state.
SELECT id, commuter_id, created_at,
       row_number() OVER w AS trip_number,
       CAST(SUM(COALESCE(CAST(round(co2_saved_kg * 1000) AS BIGINT), 0)) OVER w AS BIGINT) AS total_co2_g,
       CAST(SUM(COALESCE(CAST(round(co2_saved_kg * 1000) AS BIGINT), 0)) OVER w AS DOUBLE) / 1000 AS total_co2_saved_kg,
       CAST(SUM(COALESCE(points_earned, 0)) OVER w AS BIGINT) AS total_points
FROM trips
WINDOW w AS (PARTITION BY commuter_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

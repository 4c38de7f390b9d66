-- This month's CO2 per active commuter and percent of the monthly goal.
WITH m AS (
  SELECT commuter_id, SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)) AS g FROM trips
  WHERE timezone('UTC', created_at) >= TIMESTAMP '2026-01-01' AND timezone('UTC', created_at) < TIMESTAMP '2026-02-01'
  GROUP BY commuter_id
)
SELECT c.id AS commuter_id, CAST(COALESCE(m.g, 0) AS DOUBLE) / 1000 AS month_co2_kg, c.monthly_goal_kg AS goal_kg,
       CASE WHEN c.monthly_goal_kg IS NULL OR isnan(c.monthly_goal_kg) OR c.monthly_goal_kg = 0 THEN NULL
            ELSE CAST(least(100, floor(CAST(COALESCE(m.g, 0) AS DOUBLE) / 1000 / c.monthly_goal_kg * 100)) AS INTEGER) END AS percent
FROM commuters c LEFT JOIN m ON m.commuter_id = c.id
WHERE COALESCE(c.is_active, true)

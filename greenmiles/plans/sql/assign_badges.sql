-- Badge held after each stored trip and whether that trip changed it.
WITH t AS (
  SELECT id, commuter_id, COALESCE(CAST(round(co2_saved_kg * 1000) AS BIGINT), 0) AS g,
         CAST(SUM(COALESCE(CAST(round(co2_saved_kg * 1000) AS BIGINT), 0)) OVER (
           PARTITION BY commuter_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_co2_g
  FROM trips
)
SELECT id, commuter_id, total_co2_g, CASE WHEN total_co2_g >= 100000 THEN '💎 Earth Guardian' WHEN total_co2_g >= 50000 THEN '🏆 Green Champion' WHEN total_co2_g >= 10000 THEN '🌍 Carbon Saver' WHEN total_co2_g >= 100 THEN '🌱 Green Starter' ELSE 'Newbie' END AS badge,
       CASE WHEN total_co2_g >= 100000 THEN '💎 Earth Guardian' WHEN total_co2_g >= 50000 THEN '🏆 Green Champion' WHEN total_co2_g >= 10000 THEN '🌍 Carbon Saver' WHEN total_co2_g >= 100 THEN '🌱 Green Starter' ELSE 'Newbie' END <> CASE WHEN (total_co2_g - g) >= 100000 THEN '💎 Earth Guardian' WHEN (total_co2_g - g) >= 50000 THEN '🏆 Green Champion' WHEN (total_co2_g - g) >= 10000 THEN '🌍 Carbon Saver' WHEN (total_co2_g - g) >= 100 THEN '🌱 Green Starter' ELSE 'Newbie' END AS badge_awarded
FROM t

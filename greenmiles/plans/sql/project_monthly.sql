-- 30-day projection for each distinct (mode, daily km) pattern of the requests.
WITH p AS (
  SELECT DISTINCT lower(mode) AS mode, distance_km FROM trip_requests
  WHERE lower(mode) IN ('walk', 'cycle', 'bus', 'metro', 'carpool', 'car') AND (distance_km IS NOT NULL AND NOT isnan(distance_km) AND distance_km > 0)
), g AS (SELECT *, CAST((floor(((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0)) + CASE WHEN (((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0))) > 0.5 OR ((((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0))) = 0.5 AND (((((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)))) * 1000.0 - ((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 1000.0)) + ((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) - (((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - CASE mode WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END) * distance_km) / 1000.0))))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) AS g FROM p)
SELECT mode, distance_km, CAST(g AS DOUBLE) / 1000 AS daily_co2_saved_kg, CAST(g * 30 AS DOUBLE) / 1000 AS monthly_co2_saved_kg
FROM g

-- Bulk preview: CO2 saved by each request's top-level mode and distance ('car' saves 0).
WITH r AS (SELECT DISTINCT ON (seq) seq, lower(mode) AS mode_norm, distance_km FROM trip_requests),
f AS (SELECT *, CASE mode_norm WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 WHEN 'car' THEN 192 END AS factor FROM r),
v AS (SELECT *, COALESCE(factor IS NOT NULL AND (distance_km IS NOT NULL AND NOT isnan(distance_km) AND distance_km > 0), false) AS valid FROM f),
g AS (SELECT *, CASE WHEN valid THEN CAST((floor(((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0)) + CASE WHEN (((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0))) > 0.5 OR ((((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0))) = 0.5 AND (((((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - factor) * distance_km) / 1000.0)))) * 1000.0 - ((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 1000.0)) + ((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) - (((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - factor) * distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - factor) * distance_km) / 1000.0))))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) END AS co2_g FROM v)
SELECT seq, mode_norm, distance_km, valid, CAST(co2_g AS DOUBLE) / 1000 AS co2_saved_kg, co2_g FROM g

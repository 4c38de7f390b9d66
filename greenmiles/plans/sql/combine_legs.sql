-- One trip per valid multi-leg request: per-leg grams, total CO2, distance to 1 dp, first leg's mode.
WITH r AS (SELECT DISTINCT ON (seq) * FROM trip_requests WHERE legs IS NOT NULL AND len(legs) > 0),
v AS (SELECT * FROM r WHERE len(list_filter(legs, lambda l: (CASE WHEN lower(l.mode) IS NULL OR lower(l.mode) NOT IN ('walk', 'cycle', 'bus', 'metro', 'carpool') THEN 'unsupported_leg_mode' WHEN NOT (l.distance_km IS NOT NULL AND NOT isnan(l.distance_km) AND l.distance_km > 0) THEN 'invalid_leg_distance' END) IS NOT NULL)) = 0),
g AS (SELECT seq, legs, list_transform(legs, lambda l: CAST((floor(((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0)) + CASE WHEN (((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0))) > 0.5 OR ((((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0) - floor(((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0))) = 0.5 AND (((((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)))) * 1000.0 - ((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 1000.0)) + ((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) - (((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 134217729.0) - (((greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0)) * 134217729.0) - (greatest(0.0, ((192 - CASE lower(l.mode) WHEN 'walk' THEN 0 WHEN 'cycle' THEN 0 WHEN 'metro' THEN 41 WHEN 'bus' THEN 89 WHEN 'carpool' THEN 43 END) * l.distance_km) / 1000.0))))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT)) AS leg_co2_g FROM v)
SELECT seq, lower(legs[1].mode) AS mode, CAST((floor(((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0)) + CASE WHEN (((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0) - floor(((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0))) > 0.5 OR ((((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0) - floor(((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0))) = 0.5 AND (((((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 134217729.0) - (((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 134217729.0) - (list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)))) * 10.0 - ((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 10.0)) + ((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) - (((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 134217729.0) - (((list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b)) * 134217729.0) - (list_reduce(list_transform(legs, lambda l: l.distance_km), lambda a, b: a + b))))) * 10.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 10.0 AS distance_km,
       CAST(len(legs) AS INTEGER) AS n_legs, leg_co2_g,
       CAST(list_sum(leg_co2_g) AS BIGINT) AS co2_g, CAST(list_sum(leg_co2_g) AS DOUBLE) / 1000 AS co2_saved_kg
FROM g

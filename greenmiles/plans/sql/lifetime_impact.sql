-- Everyday equivalents of each commuter's lifetime CO2 (exact binary rounding, halves up).
SELECT commuter_id, total_co2_saved_kg, (CAST((floor(((x / 21.0) * 1000.0)) + CASE WHEN (((x / 21.0) * 1000.0) - floor(((x / 21.0) * 1000.0))) > 0.5 OR ((((x / 21.0) * 1000.0) - floor(((x / 21.0) * 1000.0))) = 0.5 AND (((((x / 21.0) * 134217729.0) - (((x / 21.0) * 134217729.0) - (x / 21.0))) * 1000.0 - ((x / 21.0) * 1000.0)) + ((x / 21.0) - (((x / 21.0) * 134217729.0) - (((x / 21.0) * 134217729.0) - (x / 21.0)))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 1000.0) AS trees_planted, CAST((floor(((x / 0.008) * 1.0)) + CASE WHEN (((x / 0.008) * 1.0) - floor(((x / 0.008) * 1.0))) > 0.5 OR ((((x / 0.008) * 1.0) - floor(((x / 0.008) * 1.0))) = 0.5 AND (((((x / 0.008) * 134217729.0) - (((x / 0.008) * 134217729.0) - (x / 0.008))) * 1.0 - ((x / 0.008) * 1.0)) + ((x / 0.008) - (((x / 0.008) * 134217729.0) - (((x / 0.008) * 134217729.0) - (x / 0.008)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) AS phone_charges, (CAST((floor(((x / 0.192) * 10.0)) + CASE WHEN (((x / 0.192) * 10.0) - floor(((x / 0.192) * 10.0))) > 0.5 OR ((((x / 0.192) * 10.0) - floor(((x / 0.192) * 10.0))) = 0.5 AND (((((x / 0.192) * 134217729.0) - (((x / 0.192) * 134217729.0) - (x / 0.192))) * 10.0 - ((x / 0.192) * 10.0)) + ((x / 0.192) - (((x / 0.192) * 134217729.0) - (((x / 0.192) * 134217729.0) - (x / 0.192)))) * 10.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 10.0) AS km_driving_avoided, CAST((floor(((x / 0.05) * 1.0)) + CASE WHEN (((x / 0.05) * 1.0) - floor(((x / 0.05) * 1.0))) > 0.5 OR ((((x / 0.05) * 1.0) - floor(((x / 0.05) * 1.0))) = 0.5 AND (((((x / 0.05) * 134217729.0) - (((x / 0.05) * 134217729.0) - (x / 0.05))) * 1.0 - ((x / 0.05) * 1.0)) + ((x / 0.05) - (((x / 0.05) * 134217729.0) - (((x / 0.05) * 134217729.0) - (x / 0.05)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) AS plastic_bottles_recycled, CAST((floor(((x / 0.01) * 1.0)) + CASE WHEN (((x / 0.01) * 1.0) - floor(((x / 0.01) * 1.0))) > 0.5 OR ((((x / 0.01) * 1.0) - floor(((x / 0.01) * 1.0))) = 0.5 AND (((((x / 0.01) * 134217729.0) - (((x / 0.01) * 134217729.0) - (x / 0.01))) * 1.0 - ((x / 0.01) * 1.0)) + ((x / 0.01) - (((x / 0.01) * 134217729.0) - (((x / 0.01) * 134217729.0) - (x / 0.01)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) AS led_bulb_hours
FROM (SELECT id AS commuter_id, total_co2_saved_kg, greatest(0.0, COALESCE(total_co2_saved_kg, 0.0)) AS x FROM commuters)

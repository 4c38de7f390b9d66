-- Next badge tier above the stored lifetime CO2, kg still needed and percent measured from zero.
WITH c AS (SELECT id, total_co2_saved_kg, COALESCE(total_co2_saved_kg, 0.0) AS t FROM commuters),
n AS (SELECT *, CASE WHEN t < 0.1 THEN '🌱 Green Starter' WHEN t < 10.0 THEN '🌍 Carbon Saver' WHEN t < 50.0 THEN '🏆 Green Champion' WHEN t < 100.0 THEN '💎 Earth Guardian' END AS next_badge, CAST(CASE WHEN t < 0.1 THEN 0.1 WHEN t < 10.0 THEN 10.0 WHEN t < 50.0 THEN 50.0 WHEN t < 100.0 THEN 100.0 END AS DOUBLE) AS nt FROM c)
SELECT id, total_co2_saved_kg, next_badge, (CAST((floor(((nt - t) * 1000.0)) + CASE WHEN (((nt - t) * 1000.0) - floor(((nt - t) * 1000.0))) > 0.5 OR ((((nt - t) * 1000.0) - floor(((nt - t) * 1000.0))) = 0.5 AND (((((nt - t) * 134217729.0) - (((nt - t) * 134217729.0) - (nt - t))) * 1000.0 - ((nt - t) * 1000.0)) + ((nt - t) - (((nt - t) * 134217729.0) - (((nt - t) * 134217729.0) - (nt - t)))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 1000.0) AS kg_needed,
       CASE WHEN nt IS NOT NULL THEN CAST(least(100, floor(t / nt * 100)) AS INTEGER) END AS percent
FROM n

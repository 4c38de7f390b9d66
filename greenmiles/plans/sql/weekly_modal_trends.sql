-- Trips and CO2 per Monday-based week label and mode.
SELECT strftime(CAST(timezone('UTC', created_at) AS DATE), '%Y-%W') AS week, mode, COUNT(*) AS trips,
       CAST(COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS DOUBLE) / 1000 AS co2_saved_kg
FROM trips GROUP BY week, mode

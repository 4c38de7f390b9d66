-- CO2 per day, week and month with a five-mode breakdown; the 30 oldest labels per period.
WITH t AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, mode, CAST(round(co2_saved_kg * 1000) AS BIGINT) AS g FROM trips
), l AS (
  SELECT 'day' AS period, strftime(d, '%Y-%m-%d') AS label, mode, g FROM t
  UNION ALL SELECT 'week', strftime(d, '%Y-%W'), mode, g FROM t
  UNION ALL SELECT 'month', strftime(d, '%Y-%m'), mode, g FROM t
), a AS (
  SELECT period, label,
         COALESCE(SUM(g), 0) AS g,
         COALESCE(SUM(g) FILTER (WHERE mode = 'walk'), 0) AS walk_g,
         COALESCE(SUM(g) FILTER (WHERE mode = 'cycle'), 0) AS cycle_g,
         COALESCE(SUM(g) FILTER (WHERE mode = 'bus'), 0) AS bus_g,
         COALESCE(SUM(g) FILTER (WHERE mode = 'metro'), 0) AS metro_g,
         COALESCE(SUM(g) FILTER (WHERE mode = 'carpool'), 0) AS carpool_g
  FROM l GROUP BY period, label
)
SELECT period, label, CAST(g AS DOUBLE) / 1000 AS co2_saved_kg, CAST(walk_g AS DOUBLE) / 1000 AS walk_kg,
       CAST(cycle_g AS DOUBLE) / 1000 AS cycle_kg, CAST(bus_g AS DOUBLE) / 1000 AS bus_kg,
       CAST(metro_g AS DOUBLE) / 1000 AS metro_kg, CAST(carpool_g AS DOUBLE) / 1000 AS carpool_kg
FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY label) AS rn FROM a) WHERE rn <= 30

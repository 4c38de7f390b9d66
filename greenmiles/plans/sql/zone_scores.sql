-- The twelve map zones with CO2, trips, top mode and colour band, zero-filled.
WITH z(zone) AS (
  VALUES ('Riverside'), ('Old Mill'), ('Harbor Point'), ('Cedar Park'), ('Tech Corridor'), ('Northgate'),
         ('Lakeshore'), ('Eastfield'), ('Sunset Heights'), ('Market Square'), ('Greenbelt'), ('Airport Road')
), cm AS (
  SELECT city, mode, COALESCE(SUM(CAST(round(co2_saved_kg * 1000) AS BIGINT)), 0) AS g, COUNT(*) AS n
  FROM trips GROUP BY city, mode
), s AS (
  SELECT city, CAST(SUM(g) AS DOUBLE) / 1000 AS kg, SUM(n) AS trips, arg_min(mode, (-n, mode)) AS top_mode
  FROM cm GROUP BY city
)
SELECT z.zone, COALESCE(s.kg, 0) AS co2_saved_kg, COALESCE(s.trips, 0) AS trips,
       COALESCE(s.top_mode, 'N/A') AS top_mode,
       CAST(CASE WHEN COALESCE(s.kg, 0) <= 10 THEN 1 WHEN s.kg <= 50 THEN 2 WHEN s.kg <= 100 THEN 3
                 WHEN s.kg <= 200 THEN 4 ELSE 5 END AS INTEGER) AS band
FROM z LEFT JOIN s ON s.city = z.zone

-- Trips and savings by zone and mode, per day, else per month, else in all, each figure of ten commuters or more.
WITH zones AS (
  SELECT unnest(['Riverside', 'Old Mill', 'Harbor Point', 'Cedar Park', 'Tech Corridor', 'Northgate', 'Lakeshore',
                 'Eastfield', 'Sunset Heights', 'Market Square', 'Greenbelt', 'Airport Road']) AS zone
), zoned AS (
  SELECT t.id, z.zone, t.mode, t.commuter_id, CAST(round(COALESCE(t.co2_saved_kg, 0) * 1000) AS BIGINT) AS g,
         strftime(t.created_at, '%Y-%m-%d') AS day, strftime(t.created_at, '%Y-%m') AS month
  FROM trips t JOIN zones z ON lower(z.zone) = lower(trim(regexp_replace(
    t.city, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
), by_day AS (
  SELECT *, (SELECT count(DISTINCT o.commuter_id) FROM zoned o WHERE (o.zone, o.mode, o.day) = (z.zone, z.mode, z.day)) >= 10 AS ok
  FROM zoned z
), left_by_day AS (SELECT * EXCLUDE ok FROM by_day WHERE NOT ok
), by_month AS (
  SELECT *, (SELECT count(DISTINCT o.commuter_id) FROM left_by_day o
             WHERE (o.zone, o.mode, o.month) = (z.zone, z.mode, z.month)) >= 10 AS ok
  FROM left_by_day z
), released AS (
  SELECT zone, mode, day AS period, commuter_id, g FROM by_day WHERE ok
  UNION ALL SELECT zone, mode, month, commuter_id, g FROM by_month WHERE ok
  UNION ALL SELECT zone, mode, 'all', commuter_id, g FROM by_month WHERE NOT ok
)
SELECT zone, mode, period, count(*) AS trips, CAST(sum(g) AS DOUBLE) / 1000 AS co2_saved_kg
FROM released GROUP BY zone, mode, period HAVING count(DISTINCT commuter_id) >= 10

-- Every stored spelling of a city, the map zone it names and the trips that carry it.
WITH zones AS (
  SELECT unnest(['Riverside', 'Old Mill', 'Harbor Point', 'Cedar Park', 'Tech Corridor', 'Northgate', 'Lakeshore',
                 'Eastfield', 'Sunset Heights', 'Market Square', 'Greenbelt', 'Airport Road']) AS zone
),
cities AS (SELECT city FROM trips UNION SELECT city FROM commuters UNION SELECT city FROM employers)
SELECT c.city, z.zone, (SELECT count(*) FROM trips t WHERE t.city = c.city) AS trips
FROM cities c LEFT JOIN zones z ON lower(z.zone) = lower(trim(regexp_replace(
  c.city, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
WHERE c.city IS NOT NULL

-- Trip counts per mode within each commuter home city and across all cities.
WITH j AS (SELECT c.city, t.mode FROM trips t JOIN commuters c ON c.id = t.commuter_id)
SELECT city, false AS is_total, mode, COUNT(*) AS trips FROM j GROUP BY city, mode
UNION ALL
SELECT 'All', true, mode, COUNT(*) FROM j GROUP BY mode

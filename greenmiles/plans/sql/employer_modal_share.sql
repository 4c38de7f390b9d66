-- Trip counts per employer, time range and mode.
WITH r(time_range, start_ts) AS (
  VALUES ('all', TIMESTAMP '1970-01-01 00:00:00'), ('this_month', TIMESTAMP '2026-01-01 00:00:00'),
         ('this_week', TIMESTAMP '2026-01-19 00:00:00')
)
SELECT c.employer_id, r.time_range, t.mode, COUNT(*) AS trips
FROM trips t JOIN commuters c ON c.id = t.commuter_id JOIN employers e ON e.id = c.employer_id
JOIN r ON timezone('UTC', t.created_at) >= r.start_ts
GROUP BY c.employer_id, r.time_range, t.mode

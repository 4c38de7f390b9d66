-- An employer of the same city (smallest id) for commuters without one.
WITH e AS (SELECT city, min(id) AS eid FROM employers WHERE city IS NOT NULL GROUP BY city)
SELECT c.id AS commuter_id, c.city, e.eid AS assigned_employer_id
FROM commuters c LEFT JOIN e ON e.city = c.city
WHERE c.employer_id IS NULL OR c.employer_id = ''

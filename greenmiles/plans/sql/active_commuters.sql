WITH span AS (SELECT min(created_at)::DATE AS first, max(created_at)::DATE AS last FROM trips),
grid AS (
    SELECT id AS employer_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS date
    FROM employers, span WHERE first IS NOT NULL),
active AS (
    SELECT DISTINCT c.employer_id, t.commuter_id, t.created_at::DATE AS day
    FROM trips t JOIN commuters c ON t.commuter_id = c.id)
SELECT g.employer_id, g.date,
       count(DISTINCT a.commuter_id) FILTER (a.day = g.date) AS day_commuters,
       count(DISTINCT a.commuter_id) FILTER (a.day > g.date - 7) AS week_commuters,
       count(DISTINCT a.commuter_id) AS month_commuters
FROM grid g LEFT JOIN active a ON a.employer_id = g.employer_id AND a.day BETWEEN g.date - 29 AND g.date
GROUP BY ALL

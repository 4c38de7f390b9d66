-- One row per commuter home city and for all cities: summary, modal share and the ten leading employers.
WITH j AS (
  SELECT c.city, t.commuter_id, t.mode, CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g
  FROM trips t JOIN commuters c ON c.id = t.commuter_id
), groups AS (
  SELECT city, false AS is_total, COALESCE(SUM(g), 0) AS g, COUNT(*) AS trips, COUNT(DISTINCT commuter_id) AS commuters
  FROM j GROUP BY city
  UNION ALL
  SELECT 'All', true, COALESCE(SUM(g), 0), COUNT(*), COUNT(DISTINCT commuter_id) FROM j
), share AS (
  SELECT city, false AS is_total, map(list(mode), list(n)) AS modal_share
  FROM (SELECT city, mode, COUNT(*) AS n FROM j GROUP BY city, mode) GROUP BY city
  UNION ALL
  SELECT 'All', true, map(list(mode), list(n)) FROM (SELECT mode, COUNT(*) AS n FROM j GROUP BY mode)
), emp AS (
  SELECT m.id AS employer_id, m.name, m.city, COALESCE(SUM(CAST(round(t.co2_saved_kg * 1000) AS BIGINT)), 0) AS g
  FROM trips t JOIN commuters c ON c.id = t.commuter_id JOIN employers m ON m.id = c.employer_id
  GROUP BY m.id, m.name, m.city
), scoped AS (
  SELECT 'All' AS scope, true AS is_total, employer_id, name, g FROM emp
  UNION ALL
  SELECT city, false, employer_id, name, g FROM emp WHERE city IS NOT NULL
), top AS (
  SELECT scope, is_total,
         list(struct_pack(employer_id := employer_id, name := name, co2_saved_kg := CAST(g AS DOUBLE) / 1000) ORDER BY rn) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY scope, is_total ORDER BY g DESC, employer_id) AS rn FROM scoped)
  WHERE rn <= 10 GROUP BY scope, is_total
)
SELECT g.city, g.is_total, CAST(g.g AS DOUBLE) / 1000 AS co2_saved_kg, g.trips, g.commuters,
       COALESCE(s.modal_share, MAP([]::VARCHAR[], []::BIGINT[])) AS modal_share,
       COALESCE(top.t, []) AS top_employers
FROM groups g
LEFT JOIN share s ON s.city IS NOT DISTINCT FROM g.city AND s.is_total = g.is_total
LEFT JOIN top ON top.scope = g.city AND top.is_total = g.is_total

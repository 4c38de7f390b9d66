-- Certificate data per employer for January 2026.

WITH months(month) AS (VALUES ('2026-01')),
t AS (
  SELECT strftime(timezone('UTC', t.created_at), '%Y-%m') AS month, c.employer_id, c.id AS commuter_id, c.user_id,
         CAST(round(t.co2_saved_kg * 1000) AS BIGINT) AS g
  FROM trips t JOIN commuters c ON c.id = t.commuter_id AND c.employer_id IS NOT NULL
), tot AS (
  SELECT month, employer_id, COUNT(*) AS trips, COALESCE(SUM(g), 0) AS g FROM t GROUP BY month, employer_id
), pc AS (
  SELECT t.month, t.employer_id, t.commuter_id, u.name, COALESCE(SUM(t.g), 0) AS g
  FROM t JOIN users u ON u.id = t.user_id GROUP BY t.month, t.employer_id, t.commuter_id, u.name
), top AS (
  SELECT month, employer_id,
         list(struct_pack(first_name := split_part(name, ' ', 1), co2_kg := (CAST((floor(((CAST(g AS DOUBLE) / 1000) * 10.0)) + CASE WHEN (((CAST(g AS DOUBLE) / 1000) * 10.0) - floor(((CAST(g AS DOUBLE) / 1000) * 10.0))) > 0.5 OR ((((CAST(g AS DOUBLE) / 1000) * 10.0) - floor(((CAST(g AS DOUBLE) / 1000) * 10.0))) = 0.5 AND (((((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (CAST(g AS DOUBLE) / 1000))) * 10.0 - ((CAST(g AS DOUBLE) / 1000) * 10.0)) + ((CAST(g AS DOUBLE) / 1000) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (((CAST(g AS DOUBLE) / 1000) * 134217729.0) - (CAST(g AS DOUBLE) / 1000)))) * 10.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 10.0)) ORDER BY rn) AS top_commuters
  FROM (SELECT *, row_number() OVER (PARTITION BY month, employer_id ORDER BY g DESC, commuter_id) AS rn FROM pc)
  WHERE rn <= 3 GROUP BY month, employer_id
), base AS (
  SELECT months.month, e.id AS employer_id, e.name, COALESCE(tot.trips, 0) AS trips,
         CAST(COALESCE(tot.g, 0) AS DOUBLE) / 1000 AS kg, top.top_commuters
  FROM employers e CROSS JOIN months
  LEFT JOIN tot ON tot.employer_id = e.id AND tot.month = months.month
  LEFT JOIN top ON top.employer_id = e.id AND top.month = months.month
)
SELECT employer_id, name, trips, kg AS co2_kg, (CAST((floor(((kg) * 100.0)) + CASE WHEN (((kg) * 100.0) - floor(((kg) * 100.0))) > 0.5 OR ((((kg) * 100.0) - floor(((kg) * 100.0))) = 0.5 AND (((((kg) * 134217729.0) - (((kg) * 134217729.0) - (kg))) * 100.0 - ((kg) * 100.0)) + ((kg) - (((kg) * 134217729.0) - (((kg) * 134217729.0) - (kg)))) * 100.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS co2_kg_2dp,
       (CAST((floor(((kg / 21.0) * 1000.0)) + CASE WHEN (((kg / 21.0) * 1000.0) - floor(((kg / 21.0) * 1000.0))) > 0.5 OR ((((kg / 21.0) * 1000.0) - floor(((kg / 21.0) * 1000.0))) = 0.5 AND (((((kg / 21.0) * 134217729.0) - (((kg / 21.0) * 134217729.0) - (kg / 21.0))) * 1000.0 - ((kg / 21.0) * 1000.0)) + ((kg / 21.0) - (((kg / 21.0) * 134217729.0) - (((kg / 21.0) * 134217729.0) - (kg / 21.0)))) * 1000.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 1000.0) AS trees_planted, (CAST((floor(((kg / 0.192) * 10.0)) + CASE WHEN (((kg / 0.192) * 10.0) - floor(((kg / 0.192) * 10.0))) > 0.5 OR ((((kg / 0.192) * 10.0) - floor(((kg / 0.192) * 10.0))) = 0.5 AND (((((kg / 0.192) * 134217729.0) - (((kg / 0.192) * 134217729.0) - (kg / 0.192))) * 10.0 - ((kg / 0.192) * 10.0)) + ((kg / 0.192) - (((kg / 0.192) * 134217729.0) - (((kg / 0.192) * 134217729.0) - (kg / 0.192)))) * 10.0) >= 0) THEN 1 ELSE 0 END) AS DOUBLE) / 10.0) AS km_driving_avoided,
       CAST((floor(((kg / 0.008) * 1.0)) + CASE WHEN (((kg / 0.008) * 1.0) - floor(((kg / 0.008) * 1.0))) > 0.5 OR ((((kg / 0.008) * 1.0) - floor(((kg / 0.008) * 1.0))) = 0.5 AND (((((kg / 0.008) * 134217729.0) - (((kg / 0.008) * 134217729.0) - (kg / 0.008))) * 1.0 - ((kg / 0.008) * 1.0)) + ((kg / 0.008) - (((kg / 0.008) * 134217729.0) - (((kg / 0.008) * 134217729.0) - (kg / 0.008)))) * 1.0) >= 0) THEN 1 ELSE 0 END) AS BIGINT) AS phone_charges,
       COALESCE(top_commuters, []) AS top_commuters
FROM base

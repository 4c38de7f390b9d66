-- Admit or reject each request with its first failing reason; default the city.
WITH r AS (SELECT DISTINCT ON (seq) * FROM trip_requests),
j AS (
  SELECT r.*, c.id AS cid, COALESCE(c.is_active, true) AS active, c.city AS home,
         list_filter(list_transform(r.legs, lambda l: CASE WHEN lower(l.mode) IS NULL OR lower(l.mode) NOT IN ('walk', 'cycle', 'bus', 'metro', 'carpool') THEN 'unsupported_leg_mode' WHEN NOT (l.distance_km IS NOT NULL AND NOT isnan(l.distance_km) AND l.distance_km > 0) THEN 'invalid_leg_distance' END), lambda x: x IS NOT NULL) AS leg_reasons
  FROM r LEFT JOIN commuters c ON c.id = r.commuter_id
), x AS (
  SELECT *, CASE
    WHEN cid IS NULL OR NOT active THEN 'inactive_or_unknown'
    WHEN legs IS NOT NULL AND len(legs) > 0 THEN leg_reasons[1]
    WHEN mode IS NULL OR mode = '' OR NOT (distance_km IS NOT NULL AND NOT isnan(distance_km) AND distance_km > 0) THEN 'invalid_mode_or_distance'
    WHEN lower(mode) NOT IN ('walk', 'cycle', 'bus', 'metro', 'carpool') THEN 'unsupported_mode' END AS reject_reason
  FROM j
)
SELECT seq, commuter_id, channel, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN city IS NULL OR city = '' THEN home ELSE city END AS city
FROM x

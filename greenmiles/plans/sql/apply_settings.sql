-- Last valid write per field for active commuters; counts of applied and rejected updates.
WITH u AS (
  SELECT *, (monthly_goal_kg IS NOT NULL AND NOT isnan(monthly_goal_kg) AND monthly_goal_kg > 0) AS gv,
         notify_enabled IS NOT NULL AS nv, COALESCE(notify_hour BETWEEN 0 AND 23, false) AS hv
  FROM setting_updates
), a AS (
  SELECT commuter_id,
         arg_max(monthly_goal_kg, (ts, seq)) FILTER (WHERE gv) AS g, bool_or(gv) AS has_g,
         arg_max(notify_enabled, (ts, seq)) FILTER (WHERE nv) AS n, bool_or(nv) AS has_n,
         arg_max(notify_hour, (ts, seq)) FILTER (WHERE hv) AS h, bool_or(hv) AS has_h,
         count(*) FILTER (WHERE COALESCE(gv OR nv OR hv, false)) AS applied,
         count(*) FILTER (WHERE NOT COALESCE(gv OR nv OR hv, false)) AS rejected
  FROM u GROUP BY commuter_id
)
SELECT c.id AS commuter_id, CASE WHEN a.has_g THEN a.g ELSE c.monthly_goal_kg END AS monthly_goal_kg,
       CASE WHEN a.has_n THEN a.n ELSE COALESCE(c.notify_enabled, true) END AS notify_enabled,
       CAST(CASE WHEN a.has_h THEN a.h ELSE COALESCE(c.notify_hour, 8) END AS INTEGER) AS notify_hour,
       COALESCE(a.applied, 0) AS updates_applied, COALESCE(a.rejected, 0) AS rejected_updates
FROM commuters c LEFT JOIN a ON a.commuter_id = c.id WHERE COALESCE(c.is_active, true)

-- Each active commuter against the six fixed offers: affordable, else the shortfall.
WITH o(offer_cost) AS (VALUES (50), (75), (100), (120), (150), (200))
SELECT c.id AS commuter_id, CAST(o.offer_cost AS BIGINT) AS offer_cost, COALESCE(c.total_points, 0) AS points,
       COALESCE(c.total_points, 0) >= o.offer_cost AS affordable,
       CAST(greatest(0, o.offer_cost - COALESCE(c.total_points, 0)) AS BIGINT) AS shortfall
FROM commuters c CROSS JOIN o WHERE COALESCE(c.is_active, true)

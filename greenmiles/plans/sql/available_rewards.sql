-- Active catalog items of each active commuter's employer, out-of-stock items included.
SELECT c.id AS commuter_id, r.id AS reward_id, r.employer_id, r.name, r.description, r.points_cost, r.stock
FROM commuters c JOIN reward_catalog r ON r.employer_id = c.employer_id
WHERE COALESCE(c.is_active, true) AND c.employer_id IS NOT NULL AND COALESCE(r.is_active, true)

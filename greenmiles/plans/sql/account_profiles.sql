-- Each account's effective id, role, employer and city.
WITH p AS (
  SELECT user_id, arg_min(struct_pack(pid := id, employer_id := employer_id, city := city), id) AS p
  FROM commuters WHERE COALESCE(is_active, true) GROUP BY user_id
)
SELECT u.id AS user_id, u.role,
       CASE WHEN u.role = 'commuter' AND p.p IS NOT NULL THEN p.p.pid ELSE u.id END AS effective_id,
       CASE WHEN u.role = 'commuter' THEN p.p.employer_id WHEN u.role = 'employer' THEN u.id END AS employer_id,
       CASE WHEN u.role = 'commuter' THEN p.p.city WHEN u.role = 'employer' THEN e.city END AS city,
       COALESCE(u.role = 'commuter' AND p.p IS NULL, false) AS no_active_profile
FROM users u LEFT JOIN p ON p.user_id = u.id LEFT JOIN employers e ON e.id = u.id

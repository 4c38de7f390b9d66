-- Top three active commuters of each employer by lifetime CO2.
SELECT * FROM (
  SELECT c.employer_id,
         CAST(row_number() OVER (PARTITION BY c.employer_id ORDER BY c.total_co2_saved_kg DESC NULLS LAST, c.id) AS INTEGER) AS rank,
         c.id AS commuter_id, u.name, c.total_co2_saved_kg, c.total_points, c.badge, c.city
  FROM commuters c JOIN users u ON u.id = c.user_id
  WHERE COALESCE(c.is_active, true) AND c.employer_id IS NOT NULL
) WHERE rank <= 3

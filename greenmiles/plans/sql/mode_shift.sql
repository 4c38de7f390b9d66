-- Commuters by main mode of one month and of the next, over every pair of consecutive months.
WITH counts AS (
  SELECT commuter_id, CAST(date_trunc('month', created_at) AS DATE) AS month, mode, count(*) AS n FROM trips GROUP BY ALL
),
main AS (
  SELECT commuter_id, month, mode FROM counts
  QUALIFY row_number() OVER (PARTITION BY commuter_id, month ORDER BY n DESC, mode) = 1
),
months AS (
  SELECT CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM main
),
pairs AS (
  SELECT m.month, coalesce(a.mode, 'none') AS from_mode, coalesce(b.mode, 'none') AS to_mode
  FROM months m CROSS JOIN (SELECT DISTINCT commuter_id FROM main) c
  LEFT JOIN main a ON a.commuter_id = c.commuter_id AND a.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN main b ON b.commuter_id = c.commuter_id AND b.month = m.month
  WHERE a.mode IS NOT NULL OR b.mode IS NOT NULL
)
SELECT month, from_mode, to_mode, count(*) AS commuters,
       count(*) / sum(count(*)) OVER (PARTITION BY month, from_mode) AS share
FROM pairs GROUP BY month, from_mode, to_mode

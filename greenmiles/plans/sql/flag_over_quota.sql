-- API requests past the tenth in each commuter's 24-hour quota window, by a recursive fold.
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (seq) seq, commuter_id, ts FROM trip_requests WHERE channel = 'api'
), n AS (
  SELECT *, row_number() OVER (PARTITION BY commuter_id ORDER BY ts, seq) AS i FROM r
), q(commuter_id, i, seq, ts, ws, wr) AS (
  SELECT commuter_id, i, seq, ts, ts, 1 FROM n WHERE i = 1
  UNION ALL
  SELECT n.commuter_id, n.i, n.seq, n.ts,
         CASE WHEN n.ts >= q.ws + INTERVAL 24 HOUR THEN n.ts ELSE q.ws END,
         CASE WHEN n.ts >= q.ws + INTERVAL 24 HOUR THEN 1 ELSE q.wr + 1 END
  FROM q JOIN n ON n.commuter_id = q.commuter_id AND n.i = q.i + 1
)
SELECT seq, commuter_id, ts, ws AS window_start, CAST(wr AS INTEGER) AS window_rank, wr > 10 AS over_quota FROM q

WITH requests AS (SELECT DISTINCT ON (seq) seq, commuter_id, ts FROM trip_requests),
seen AS (
    SELECT *, max(ts) OVER (PARTITION BY commuter_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
    FROM requests)
SELECT seq, commuter_id, ts, newest_ts, min(ts) OVER (PARTITION BY commuter_id) AS replay_from
FROM seen WHERE newest_ts > ts

-- uses: readings
WITH steps AS (
    SELECT *, coalesce(epoch(ts - lag(ts) OVER (PARTITION BY bron, device_id ORDER BY ts))::BIGINT // 600 - 1, 0) AS gap
    FROM (SELECT DISTINCT bron, device_id, ts FROM readings WHERE device_id IS NOT NULL)
)
SELECT bron, device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_present, sum(gap)::BIGINT AS n_missing,
       count(*) FILTER (gap > 0) AS n_bad_steps, max(gap) AS longest_gap, sum(gap) = 0 AS is_regular
FROM steps GROUP BY bron, device_id

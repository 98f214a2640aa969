-- Runs finishing more than a day before the newest finishing time already seen.
WITH s AS (SELECT run_seq, utc, max(utc) OVER (ORDER BY run_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
           FROM run_results)
SELECT run_seq, utc, max_seen, CAST(trunc(epoch(max_seen) - epoch(utc)) AS BIGINT) AS lateness_seconds
FROM s WHERE utc IS NOT NULL AND utc < max_seen - INTERVAL 24 HOURS

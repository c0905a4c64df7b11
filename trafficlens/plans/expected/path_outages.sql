WITH log AS (
  SELECT DISTINCT path, timestamp, request_id, status_code >= 400 AS failed
  FROM {typed_web_log}
  WHERE timestamp IS NOT NULL AND status_code IS NOT NULL
),
placed AS (
  SELECT *,
         COUNT(*) FILTER (WHERE NOT failed) OVER in_order AS successes,
         lag(timestamp) OVER in_order AS before,
         lead(timestamp) OVER in_order AS after
  FROM log
  WINDOW in_order AS (PARTITION BY path ORDER BY timestamp, request_id)
)
SELECT first(request_id ORDER BY timestamp, request_id) AS first_request_id,
       path,
       first(before ORDER BY timestamp, request_id) AS last_success_at,
       MIN(timestamp) AS started_at,
       MAX(timestamp) AS last_failure_at,
       last(after ORDER BY timestamp, request_id) AS recovered_at,
       COUNT(*) AS failures
FROM placed
WHERE failed
GROUP BY path, successes
HAVING COUNT(*) >= 3

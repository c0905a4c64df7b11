WITH log AS (
  SELECT *, timestamp < TIMESTAMP '2026-01-16 12:00:00' AS early
  FROM {typed_web_log}
  WHERE timestamp IS NOT NULL
)
SELECT path,
       COUNT(*) FILTER (WHERE early) AS before_requests,
       COUNT(*) FILTER (WHERE NOT early) AS after_requests,
       COUNT(*) FILTER (WHERE early AND status_code >= 400) / NULLIF(COUNT(*) FILTER (WHERE early), 0) AS before_error_rate,
       COUNT(*) FILTER (WHERE NOT early AND status_code >= 400) / NULLIF(COUNT(*) FILTER (WHERE NOT early), 0) AS after_error_rate,
       AVG(response_time_ms) FILTER (WHERE early) AS before_average_response_time_ms,
       AVG(response_time_ms) FILTER (WHERE NOT early) AS after_average_response_time_ms
FROM log
GROUP BY path

SELECT path,
       COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status_code >= 400) AS errors,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / COUNT(*) AS error_rate,
       CAST(SUM(response_time_ms) AS DOUBLE) / NULLIF(COUNT(response_time_ms), 0) AS average_response_time_ms
FROM {typed_web_log}
GROUP BY path

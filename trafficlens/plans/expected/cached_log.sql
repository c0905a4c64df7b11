SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE status_code = 200) AS status_rows,
       COUNT(*) FILTER (WHERE status_code >= 400) AS error_rows,
       COUNT(*) FILTER (WHERE status_code < 400 OR status_code IS NULL) AS non_error_rows,
       CAST(SUM(response_time_ms) AS DOUBLE) / NULLIF(COUNT(response_time_ms), 0) AS average_response_time_ms,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / NULLIF(COUNT(*), 0) AS error_rate
FROM {typed_web_log}

SELECT CAST(SUM(response_time_ms) AS DOUBLE) / NULLIF(COUNT(response_time_ms), 0) AS average_response_time_ms
FROM {typed_web_log}

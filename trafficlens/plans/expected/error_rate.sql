SELECT CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / NULLIF(COUNT(*), 0) AS error_rate
FROM {typed_web_log}

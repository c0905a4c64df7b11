SELECT request_id, timestamp, user_id, path, status_code, response_time_ms,
       CASE WHEN response_time_ms IS NULL THEN NULL
            WHEN response_time_ms <= 50 THEN '빠름'
            WHEN response_time_ms <= 150 THEN '보통'
            ELSE '느림' END AS grade
FROM {typed_web_log}

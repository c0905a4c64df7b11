SELECT request_id, timestamp, user_id, path, status_code, response_time_ms,
       CAST(hour(timestamp) AS INTEGER) AS hour
FROM {typed_web_log}

SELECT request_id, timestamp, CASE WHEN user_id <> 'u0007' THEN user_id END AS user_id, path, status_code, response_time_ms
FROM (
SELECT DISTINCT request_id, timestamp, user_id, path, status_code, response_time_ms
FROM {typed_web_log}
WHERE (timestamp IS NOT NULL OR raw_timestamp IS NULL)
  AND (status_code IS NOT NULL OR raw_status_code IS NULL)
  AND (response_time_ms IS NOT NULL OR raw_response_time_ms IS NULL)
)

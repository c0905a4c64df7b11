SELECT CAST(timestamp AS DATE) AS day,
       path,
       COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status_code >= 400) AS errors,
       COUNT(response_time_ms) AS timed_requests,
       CAST(COALESCE(SUM(response_time_ms), 0) AS BIGINT) AS response_time_ms_sum
FROM (
SELECT DISTINCT request_id, timestamp, user_id, path, status_code, response_time_ms
FROM {typed_web_log}
WHERE (timestamp IS NOT NULL OR raw_timestamp IS NULL)
  AND (status_code IS NOT NULL OR raw_status_code IS NULL)
  AND (response_time_ms IS NOT NULL OR raw_response_time_ms IS NULL)
)
GROUP BY 1, 2

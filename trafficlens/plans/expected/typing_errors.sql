WITH t AS (SELECT * FROM {typed_web_log})
SELECT 'timestamp' AS column_name, COUNT(raw_timestamp) AS present_rows,
       COUNT(*) FILTER (WHERE raw_timestamp IS NOT NULL AND timestamp IS NULL) AS failed_rows,
       MIN(raw_timestamp) FILTER (WHERE raw_timestamp IS NOT NULL AND timestamp IS NULL) AS example
FROM t
UNION ALL
SELECT 'status_code', COUNT(raw_status_code),
       COUNT(*) FILTER (WHERE raw_status_code IS NOT NULL AND status_code IS NULL),
       MIN(raw_status_code) FILTER (WHERE raw_status_code IS NOT NULL AND status_code IS NULL)
FROM t
UNION ALL
SELECT 'response_time_ms', COUNT(raw_response_time_ms),
       COUNT(*) FILTER (WHERE raw_response_time_ms IS NOT NULL AND response_time_ms IS NULL),
       MIN(raw_response_time_ms) FILTER (WHERE raw_response_time_ms IS NOT NULL AND response_time_ms IS NULL)
FROM t

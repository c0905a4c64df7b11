WITH t AS (SELECT * FROM {typed_request_log})
SELECT 'requests_by_path' AS section, path AS key, COUNT(*) AS count, CAST(NULL AS DOUBLE) AS value FROM t GROUP BY path
UNION ALL
SELECT 'requests_by_status_code', CAST(status_code AS VARCHAR), COUNT(*), CAST(NULL AS DOUBLE) FROM t GROUP BY status_code
UNION ALL
SELECT 'request_by_method', method, COUNT(*), CAST(NULL AS DOUBLE) FROM t GROUP BY method
UNION ALL
SELECT 'average_response_time', NULL, NULL, CAST(SUM(response_time_ms) AS DOUBLE) / NULLIF(COUNT(response_time_ms), 0) FROM t
UNION ALL
SELECT 'error_rate', NULL, NULL, CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM t

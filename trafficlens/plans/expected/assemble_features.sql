WITH counts AS (SELECT path, COUNT(*) AS count FROM web_log GROUP BY path),
indexed AS (
  SELECT path, CAST(row_number() OVER (ORDER BY path IS NULL, count DESC, path) - 1 AS DOUBLE) AS path_index
  FROM counts
),
spare AS (SELECT CAST(COUNT(*) AS DOUBLE) AS n FROM counts WHERE path IS NOT NULL),
t AS (SELECT * FROM {typed_web_log})
SELECT t.request_id,
       [COALESCE(i.path_index, (SELECT n FROM spare)), CAST(t.status_code AS DOUBLE), CAST(t.response_time_ms AS DOUBLE)] AS features,
       (SELECT COUNT(*) FROM t WHERE status_code IS NULL OR response_time_ms IS NULL) AS dropped_rows
FROM t LEFT JOIN indexed i ON t.path = i.path
WHERE t.status_code IS NOT NULL AND t.response_time_ms IS NOT NULL

WITH labelled AS (
  SELECT request_id, timestamp, user_id, path, status_code, response_time_ms,
         CASE WHEN status_code >= 400 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
  FROM {typed_web_log}
)
SELECT *, CAST(COUNT(*) OVER () AS DOUBLE) / (CAST(2 AS DOUBLE) * COUNT(*) OVER (PARTITION BY label)) AS weight
FROM labelled

-- The request log typed by the same rules; method, path and received_at as stored.
SELECT
  CASE WHEN regexp_full_match(trim(timestamp, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(substr(trim(timestamp, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 1, 10) || ' ' || regexp_extract(trim(timestamp, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP)
  END AS timestamp,
  method,
  path,
  CASE WHEN regexp_full_match(trim(status_code, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(status_code, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS status_code,
  CASE WHEN regexp_full_match(trim(response_time_ms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(response_time_ms, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS response_time_ms,
  received_at
FROM request_log

-- Every minute near a request, with all requests of its five-minute window.
WITH log AS (
  SELECT date_trunc('minute', timestamp) AS moment, status_code FROM {typed_web_log} WHERE timestamp IS NOT NULL
),
minutes AS (
  SELECT DISTINCT moment + INTERVAL (n) MINUTE AS minute FROM log, range(5) AS r(n)
),
windows AS (
  SELECT minute, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status_code >= 400) AS errors
  FROM minutes JOIN log ON moment BETWEEN minute - INTERVAL 4 MINUTE AND minute
  GROUP BY minute
)
SELECT minute, requests, errors, errors / requests AS error_rate
FROM windows
WHERE errors / requests > 0.25

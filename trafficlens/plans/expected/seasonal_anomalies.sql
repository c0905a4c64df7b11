WITH log AS (
  SELECT path, CAST(timestamp AS DATE) AS day, hour(timestamp) AS hour FROM {typed_web_log} WHERE timestamp IS NOT NULL
),
counts AS (
  SELECT path, day, hour, COUNT(*) AS n FROM log GROUP BY ALL
),
daily AS (
  SELECT seen.path, seen.hour, days.day, COALESCE(n, 0) AS n
  FROM (SELECT DISTINCT path, hour FROM log) AS seen
  CROSS JOIN (SELECT DISTINCT day FROM log) AS days
  LEFT JOIN counts ON counts.path IS NOT DISTINCT FROM seen.path AND counts.hour = seen.hour AND counts.day = days.day
),
usual AS (
  SELECT *, median(n) OVER (PARTITION BY path, hour) AS usual_requests FROM daily
),
spread AS (
  SELECT *, greatest(median(abs(n - usual_requests)) OVER (PARTITION BY path, hour), 1) AS spread FROM usual
)
SELECT path, day + to_hours(hour) AS hour_start, n AS requests, usual_requests, spread
FROM spread
WHERE abs(n - usual_requests) > 5 * spread

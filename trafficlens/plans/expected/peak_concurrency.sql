-- The level can only rise at a start, so each hour's start and the starts in it are enough.
WITH flights AS (
  SELECT started_at, ended_at FROM finished_requests WHERE ended_at > started_at
),
moments AS (
  SELECT started_at AS moment FROM flights
  UNION
  SELECT unnest(generate_series(date_trunc('hour', started_at) + INTERVAL 1 HOUR, ended_at, INTERVAL 1 HOUR)) FROM flights
),
levels AS (
  SELECT moment, COUNT(*) AS level
  FROM moments JOIN flights ON started_at <= moment AND moment < ended_at
  GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, MAX(level) AS peak_in_flight, arg_max(moment, (level, -epoch_us(moment))) AS peak_at
FROM levels
GROUP BY 1

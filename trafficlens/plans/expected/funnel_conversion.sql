WITH log AS (
  SELECT DISTINCT user_id, timestamp, request_id, path
  FROM {typed_web_log}
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND COALESCE(status_code, 0) < 400
),
catalog AS (
  SELECT user_id, MIN((timestamp, request_id)) AS since FROM log
  WHERE path = '/catalog' OR starts_with(path, '/catalog/') GROUP BY user_id
),
basket AS (
  SELECT log.user_id, MIN((timestamp, request_id)) AS since FROM log JOIN catalog USING (user_id)
  WHERE (path = '/basket' OR starts_with(path, '/basket/')) AND (timestamp, request_id) > since GROUP BY log.user_id
),
pay AS (
  SELECT log.user_id FROM log JOIN basket USING (user_id)
  WHERE (path = '/pay' OR starts_with(path, '/pay/')) AND (timestamp, request_id) > since GROUP BY log.user_id
),
steps AS (
  SELECT 1 AS step, '/catalog' AS path, COUNT(*) AS visitors FROM catalog
  UNION ALL SELECT 2, '/basket', COUNT(*) FROM basket
  UNION ALL SELECT 3, '/pay', COUNT(*) FROM pay
)
SELECT step, path, visitors, CAST(visitors AS DOUBLE) / NULLIF(lag(visitors) OVER (ORDER BY step), 0) AS conversion_rate
FROM steps

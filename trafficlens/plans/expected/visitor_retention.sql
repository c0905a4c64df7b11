WITH came AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timestamp) AS DATE) AS week
  FROM {typed_web_log}
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
since AS (
  SELECT *, MIN(week) OVER (PARTITION BY user_id) AS first_week FROM came
),
counts AS (
  SELECT first_week, CAST(date_diff('day', first_week, week) // 7 AS INTEGER) AS weeks_later, COUNT(*) AS visitors
  FROM since
  GROUP BY 1, 2
)
SELECT first_week, weeks_later, visitors,
       CAST(visitors AS DOUBLE) / MAX(visitors) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY first_week) AS retention
FROM counts

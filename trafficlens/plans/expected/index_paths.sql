WITH counts AS (SELECT path, COUNT(*) AS count FROM web_log GROUP BY path)
SELECT path, count,
       CAST(row_number() OVER (ORDER BY path IS NULL, count DESC, path) - 1 AS DOUBLE) AS path_index
FROM counts

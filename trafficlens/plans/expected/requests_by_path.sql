SELECT path, COUNT(*) AS count FROM web_log GROUP BY path ORDER BY count DESC, path ASC NULLS LAST

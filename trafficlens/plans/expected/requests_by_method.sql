SELECT method, COUNT(*) AS count FROM request_log GROUP BY method ORDER BY count DESC, method ASC NULLS LAST

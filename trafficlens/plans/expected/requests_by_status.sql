SELECT status_code, COUNT(*) AS count FROM {typed_web_log} GROUP BY status_code ORDER BY count DESC, status_code ASC NULLS LAST

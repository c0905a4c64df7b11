SELECT 'full_read' AS section, COUNT(*) AS count FROM web_log
UNION ALL
SELECT 'partition_read', COUNT(*) FROM {typed_web_log} WHERE status_code = 200

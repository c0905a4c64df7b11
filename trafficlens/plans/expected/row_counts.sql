SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE status_code = 200) AS status_rows,
       COUNT(*) FILTER (WHERE status_code >= 400) AS error_rows,
       COUNT(*) FILTER (WHERE status_code < 400 OR status_code IS NULL) AS non_error_rows
FROM {typed_web_log}

SELECT path, response_time_ms,
       CAST(rank() OVER (PARTITION BY path ORDER BY response_time_ms DESC NULLS LAST) AS INTEGER) AS rank
FROM {typed_web_log}

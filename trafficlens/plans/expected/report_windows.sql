SELECT 'path_response_time_rank' AS section, CAST(NULL AS TIMESTAMP) AS timestamp, path, response_time_ms,
       CAST(rank() OVER (PARTITION BY path ORDER BY response_time_ms DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(NULL AS DOUBLE) AS moving_avg_response_time_ms
FROM {typed_web_log}
UNION ALL
SELECT 'moving_average_response_time', timestamp, path, response_time_ms, CAST(NULL AS INTEGER),
       AVG(response_time_ms) OVER (
         ORDER BY timestamp ASC NULLS FIRST, path ASC NULLS FIRST, response_time_ms ASC NULLS FIRST
         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
FROM {typed_web_log}

SELECT timestamp, path, response_time_ms,
       AVG(response_time_ms) OVER (
         ORDER BY timestamp ASC NULLS FIRST, path ASC NULLS FIRST, response_time_ms ASC NULLS FIRST
         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_response_time_ms
FROM {typed_web_log}

SELECT timestamp, method, path, status_code, response_time_ms FROM request_log

SELECT timestamp, method, path, status_code, response_time_ms, received_at FROM {typed_request_log}

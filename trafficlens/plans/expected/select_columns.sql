SELECT path, status_code, response_time_ms FROM {typed_web_log}

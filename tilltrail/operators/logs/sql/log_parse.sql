SELECT line_id, ip, date_time, method, resource, status, response_size FROM {{requests}}

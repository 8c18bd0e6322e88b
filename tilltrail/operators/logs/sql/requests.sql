SELECT * EXCLUDE (f), f.ip, f.clock || ' ' || f.sign || f.shift AS date_time, f.method, f.resource
FROM {{log_fields}}
WHERE f.sign = '+' AND status IS NOT NULL AND response_size IS NOT NULL

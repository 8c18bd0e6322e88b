SELECT (row_number() OVER (ORDER BY requests DESC, ip))::INT AS position, *
FROM {{log_requests_by_ip}}
QUALIFY position <= 5

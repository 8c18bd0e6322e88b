SELECT (row_number() OVER (ORDER BY requests DESC, resource))::INT AS position, *
FROM {{log_requests_by_resource}}
QUALIFY position <= 5

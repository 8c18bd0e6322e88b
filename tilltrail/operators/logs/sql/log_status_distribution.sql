SELECT status, count(*) AS requests, (row_number() OVER (ORDER BY status))::INT AS position
FROM {{requests}}
GROUP BY status

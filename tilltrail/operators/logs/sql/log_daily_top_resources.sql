WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, resource) AS place
    FROM (SELECT ts::DATE AS log_date, resource, count(*) AS requests FROM {{hits}} GROUP BY ALL)
)
SELECT now.log_date, now.place::INT AS position, now.resource, now.requests, earlier.place AS previous_position,
    coalesce(earlier.requests, 0) AS previous_requests
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.resource = now.resource AND earlier.log_date = now.log_date - 1
WHERE now.place <= 5

SELECT count(*) AS total_requests, count(*) FILTER (status >= 400) AS error_requests,
    coalesce(avg(if(status >= 400, 100, 0)), 0) AS error_pct
FROM {{requests}}
